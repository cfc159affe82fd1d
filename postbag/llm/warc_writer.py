"""Write pages to WARC files, deduplicating identical payloads."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from postbag.llm.lookups import lookup_wide_rows
from postbag.llm.tasks import (
    resolve_arrow_path,
    ship_library,
    repartition_small_input,
    batch_texts,
)
from postbag.llm.warc_format import build_html_record
from postbag.sources import files
from postbag.sources.scratch import Scratch, materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MANIFEST_SCHEMA = "name string, records bigint, bytes bigint"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = False,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return a manifest of the files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id gets the response record and the others get revisit records that refer to it. The writer
    rolls over to a new file once the current one reaches `file_bytes`.

    Tasks write hidden staging files, and only those from attempts that Spark accepted are renamed
    to their final names, so retried and speculative tasks do not produce duplicate records.

    Only `page_id`, `url` and `html` are read. Null HTML is treated as empty, a null URL becomes
    "about:blank", and whitespace in URLs is percent-encoded. A null id is omitted from its record.
    Duplicate rows produce duplicate records. When ids tie, the URL that sorts last gets the
    response record. Empty input produces no files.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.ensure_directory(spark, folder)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    writer = _ArchiveWriter(
        folder, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", compress, file_bytes
    )

    html = coalesce("html", lit("")).cast("binary")
    hashed_pages = repartition_small_input(
        pages.select("page_id", "url", "html")
    ).select(
        struct("page_id", make_valid_utf8("url").alias("url")).alias("page"),
        unhex(sha2(html, 256)).alias("content"),
        html.alias("html"),
    )
    ship_library(spark)
    with Scratch(spark) as scratch:
        digests = scratch.keep(
            hashed_pages.filter(length("html") >= min_revisit_bytes).drop("html")
        )
        digest_counts = digests.groupBy("content").agg(
            F.max("page").alias("original"), count("*")
        )
        originals = scratch.keep(
            digest_counts.filter(digest_counts[2] > 1).select("content", "original")
        )
        with_originals = lookup_wide_rows(hashed_pages, originals)
        staged_files = scratch.keep(
            with_originals.mapInArrow(writer.write, _MANIFEST_SCHEMA)
        )
        return materialize(staged_files.mapInArrow(writer.publish, _MANIFEST_SCHEMA))


class _ArchiveWriter:
    """Executor-side writer that stages and publishes the WARC files of one output folder."""

    def __init__(self, folder: str, date: str, compress: bool, file_bytes: int):
        self._folder, self._date = folder, date
        self._compress = compress
        self._file_bytes = file_bytes
        self._id_space = uuid.uuid4()

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition to hidden staging files unique to this task attempt."""
        filesystem, folder = resolve_arrow_path(self._folder)
        prefix = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
        chunks = (
            batch[span].to_pylist()
            for batch in batches
            for span in batch_texts(batch["html"])
        )
        records = (self._record(**row) for row in chain.from_iterable(chunks))
        for file_index, first_record in enumerate(records):
            name = f"{prefix}-{file_index:04}.warc{'.gz' if self._compress else ''}"
            record_count = 0
            with filesystem.open_output_stream(
                f"{folder}/_{name}", None, 2**20
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    record_count += 1
                    if (size := stream.tell()) >= self._file_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "records": [record_count], "bytes": [size]}
            )

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rename staged files to their final names, skipping any an earlier attempt published."""
        filesystem, folder = resolve_arrow_path(self._folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if not filesystem.get_file_info(f"{folder}/{name}").is_file:
                    filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")
            yield batch

    def _record(
        self, content: bytes, page: dict, html: bytes, original: dict | None
    ) -> bytes:
        is_response = original in (None, page)
        fields = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Record-ID": self._record_id(content, page),
            "WARC-Date": self._date,
            "WARC-Target-URI": _encode_target_uri(page["url"]),
            "Page-ID": page["page_id"],
        }
        if not is_response:
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(content, original),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": self._date,
                "Refers-To-Page-ID": original["page_id"],
            }
        record = build_html_record(fields, html, with_payload=is_response)
        return (
            gzip.compress(record, compresslevel=6, mtime=0)
            if self._compress
            else record
        )

    def _record_id(self, digest: bytes, page: dict) -> str:
        return f"<{uuid.uuid5(self._id_space, f'{digest.hex()} {page}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")
