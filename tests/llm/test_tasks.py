"""Tests for batch size limits, path resolution, shipping the package to executors, and the CLI."""

import sys
from zipimport import zipimporter

import numpy as np
import pyarrow as pa

from postbag.llm.__main__ import main
from postbag.llm.tasks import (
    BATCH_BYTES,
    resolve_arrow_path,
    map_texts,
    batch_by_weight,
)
from tests.llm.corpora import make_documents_df
from tests.support import values


def test_batches_cover_input_and_only_singletons_exceed_limit():
    weights = np.array([0, 3, 2, 9, 0, 5, 1])
    assert [weights[batch].tolist() for batch in batch_by_weight(weights, 5)] == [
        [0, 3, 2],
        [9],
        [0, 5],
        [1],
    ]
    assert list(batch_by_weight(weights[:0], 5)) == []


def test_tasks_receive_whole_texts_in_bounded_batches_and_shipped_package(spark):
    def inspect_batch(texts):
        archives = [
            path for path in sys.path if "postbag-" in path and path.endswith(".zip")
        ]
        is_shipped = any(zipimporter(path).find_spec("postbag") for path in archives)
        return [
            pa.array([len(texts)] * len(texts)),
            pa.array([is_shipped] * len(texts)),
        ]

    docs_df = make_documents_df(spark, ["x" * (BATCH_BYTES // 2)] * 5, partitions=1)
    result_df = map_texts(docs_df, inspect_batch, "batch_rows bigint, shipped boolean")
    assert values(result_df, "batch_rows") == [1, 2, 2, 2, 2]
    assert all(values(result_df, "shipped"))


def test_tasks_receive_invalid_utf8_as_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert values(map_texts(docs_df, lambda texts: [texts], "seen string"), "seen") == [
        "a\ufffdb"
    ]


def test_resolve_arrow_path_preserves_special_characters():
    assert resolve_arrow_path("file:/a b/c%20d#e?f")[1] == "/a b/c%20d#e?f"


def test_plan_runs_from_cli(spark, sample_folder, tmp_path, monkeypatch):
    monkeypatch.setattr("postbag.cli.start_session", lambda settings: spark)
    main(
        [
            "shard_documents",
            sample_folder,
            "--shards",
            "3",
            "--output",
            f"{tmp_path}/placed",
        ]
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/placed"), "shard")) == {0, 1, 2}
