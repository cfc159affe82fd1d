"""Tests for dropping documents when the set of excluded IDs is too large to broadcast."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from postbag.llm import lookups
from postbag.llm.selection import drop_documents, deduplicate_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset, make_df

ROWS = [*enumerate(EDGE_CASE_TEXTS), *[(3, "hot"), (4, "hot"), (None, "nameless")] * 9]
EXCLUDED_IDS = [0, 3, 3, 9, 16, 999, None]
EXPECTED_ROWS = Counter(
    row for row in ROWS if row[0] is None or row[0] not in EXCLUDED_IDS
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def docs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "_STRETCH_ROWS", 4)
    for part in range(3):
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, ROWS[part::3]),
            tmp_path / f"part {part}.parquet",
        )
    return with_conflicting_columns(spark.read.parquet(str(tmp_path)))


@pytest.fixture
def unwanted(spark):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in EXCLUDED_IDS])


def test_file_backed_documents_are_filtered_without_shuffle(docs, unwanted, capsys):
    filtered = drop_documents(docs, unwanted)
    assert (
        filtered.columns == docs.columns
        and to_multiset(filtered, "doc_id", "text") == EXPECTED_ROWS
    )
    assert set(filtered.inputFiles()) == set(docs.inputFiles())
    filtered.select("doc_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "text:string" not in plan


def test_rows_without_stable_positions_are_materialized_first(docs, unwanted):
    filtered = drop_documents(docs.dropDuplicates(["doc_id", "text"]), unwanted)
    assert to_multiset(filtered, "doc_id", "text") == Counter(set(EXPECTED_ROWS))
    assert set(filtered.inputFiles()).isdisjoint(docs.inputFiles())


def test_supports_views_and_aliases(spark, docs, unwanted, tmp_path):
    docs.createOrReplaceTempView("listed_docs")
    for df in (
        spark.table("listed_docs"),
        spark.read.parquet(str(tmp_path)).alias("other"),
    ):
        assert (
            to_multiset(drop_documents(df, unwanted), "doc_id", "text") == EXPECTED_ROWS
        )


def test_falls_back_to_join_when_arrow_cannot_access_filesystem(
    docs, unwanted, monkeypatch
):
    assert not lookups._arrow_reaches("unknown://store/folder")
    monkeypatch.setattr(lookups, "_arrow_reaches", lambda _: False)
    filtered = drop_documents(docs, unwanted)
    assert (
        filtered.columns == docs.columns
        and to_multiset(filtered, "doc_id", "text") == EXPECTED_ROWS
    )


def test_removes_duplicate_rows_unless_id_is_null(docs):
    expected = Counter(set(ROWS)) | Counter({(None, "nameless"): 9})
    assert to_multiset(deduplicate_documents(docs), "doc_id", "text") == expected


def test_handles_empty_input(docs, unwanted):
    assert drop_documents(docs.filter("doc_id < 0"), unwanted).collect() == []
    assert drop_documents(docs.limit(0), unwanted).collect() == []
    assert to_multiset(
        drop_documents(docs, unwanted.limit(0)), "doc_id", "text"
    ) == Counter(ROWS)
