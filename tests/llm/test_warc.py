"""Tests for writing WARC files and reading them in splits. Pages and corruption are synthetic."""

import gzip
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from postbag.llm import plans
from postbag.llm.warc_reader import read_warc
from postbag.llm.warc_writer import write_warc
from postbag.sources.scratch import Scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, query_pages, with_conflicting_columns
from tests.support import make_arrow_table, to_multiset, make_df, values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes, version: bytes = b"1.1") -> bytes:
    header = b"WARC/%s\r\nwarc-type: resource\r\nNote: folded\r\n line\r\ncontent-length:%d\r\n\r\n"
    return header % (version, len(block)) + block + b"\r\n\r\n"


def stored_member(content: bytes) -> bytes:
    return gzip.compress(content, compresslevel=0)


def field(name):
    return col("fields")[name]


@pytest.mark.parametrize("split_bytes", [7, 300, 2**20])
@pytest.mark.parametrize(
    ("suffix", "pack"), [("warc", bytes), ("warc.gz", stored_member)]
)
def test_ignores_records_embedded_in_payloads(
    spark, tmp_path, suffix, pack, split_bytes
):
    embedded = pack(make_warc_record(b"quoted"))
    # The third block's embedded record ends with its outer record, so it links into the real chain.
    blocks = [
        b"",
        embedded * 5,
        embedded[:-4],
        pack(make_warc_record(embedded)),
        b"WARC/1.1\r\n" * 9,
        b"x" * 999,
    ]
    records = [pack(make_warc_record(block, b"1.0")) for block in blocks * 2]
    (tmp_path / f"odd name%20.{suffix}").write_bytes(b"".join(records))
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    expected = [
        (offset, block, "folded line") for offset, block in zip(offsets, blocks * 2)
    ]
    assert to_multiset(records_df, "offset", "payload", field("note")) == Counter(
        expected
    )


@pytest.mark.parametrize("sound", [0, 2])
def test_truncated_record_raises_if_strict_else_returns_valid_prefix(
    spark, tmp_path, sound
):
    valid_record = make_warc_record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record * sound + make_warc_record(b"cut off")[:-6] + valid_record
    )
    with pytest.raises(
        ValueError, match=f"cut.warc .* offset {len(valid_record) * sound}$"
    ):
        read_warc(spark, str(tmp_path), 50)
    valid_prefix_df = read_warc(spark, str(tmp_path), 50, strict=False)
    assert values(valid_prefix_df, "payload") == [b"whole"] * sound


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip(spark, as_if_large, tmp_path, compress):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        make_warc_record(b"quoted").decode(),
        "\r\n\r\n",
        "a:WARC/1.1\r\n" * 999,
    ]
    rows = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    folder = tmp_path / "new folder"
    manifest_df = write_warc(pages_df, str(folder), compress=compress, file_bytes=1000)
    file_sizes = Counter((path.name, path.stat().st_size) for path in folder.iterdir())
    assert (
        to_multiset(manifest_df, "name", "bytes") == file_sizes and len(file_sizes) > 4
    )
    actual = to_multiset(
        read_warc(spark, str(folder), 512), field("page-id"), "url", "payload"
    )
    assert actual == Counter(
        (str(page_id), url, text.encode()) for page_id, url, text in rows
    )


def test_duplicates_meeting_min_size_become_revisits_of_highest_id(spark, tmp_path):
    rows = [
        (1, "http://a/\r\nForged: x", "large"),
        (9, None, "large"),
        (None, "http://b/", "large"),
        (4, "http://c/", "tiny"),
        (5, "http://d/", "tiny"),
        (5, "http://d/", "tiny"),
    ]
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "out"), min_revisit_bytes=5
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert to_multiset(
        records_df, "url", "record_type", field("refers-to-page-id"), "payload_bytes"
    ) == {
        ("http://a/%0D%0AForged:%20x", "revisit", "9", 5): 1,
        ("about:blank", "response", None, 5): 1,
        ("http://b/", "revisit", "9", 5): 1,
        ("http://c/", "response", None, 4): 1,
        ("http://d/", "response", None, 4): 2,
    }
    revisits = to_multiset(
        records_df.filter("payload is null"), field("warc-refers-to"), "payload_digest"
    )
    response = to_multiset(
        records_df.filter("url = 'about:blank'"),
        field("warc-record-id"),
        "payload_digest",
    )
    assert set(revisits) == set(response)


def test_ignores_uncommitted_files_and_rejects_existing_output_folder(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    folder = tmp_path / "out"
    assert write_warc(pages_df, str(folder)).collect() == []
    (folder / "_part-00000-lost.warc").write_bytes(
        make_warc_record(b"from a lost executor")
    )
    (folder / "empty.warc").touch()
    assert read_warc(spark, str(folder)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(folder))


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_keep = Scratch.keep

    def materialize_twice(scratch, df):
        original_keep(scratch, df)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", materialize_twice)
    write_warc(
        make_df(spark, PAGES_SCHEMA, [(1, None, "a"), (2, None, "b")]),
        str(tmp_path / "out"),
    )
    assert values(read_warc(spark, str(tmp_path / "out")), "payload") == [b"a", b"b"]


@pytest.mark.parametrize("large", [False, True])
def test_plan_matches_reference_sql(spark, sample_folder, tmp_path, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS * 3)]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, rows), tmp_path / "pages.parquet")
    for folder in (sample_folder, str(tmp_path)):
        expected = Counter(query_pages(plans.ARCHIVED_PAGES_SQL, folder))
        assert to_multiset(plans.archive_pages(spark, folder)) == expected
