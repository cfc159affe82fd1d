"""Tests for ledgers, versioned tables and scratch space, with a focus on interrupted writes."""

import shutil
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from postbag.sources.ledger import Ledger
from postbag.sources.scratch import Scratch, new_scratch_path
from postbag.sources.versions import MergedTable, VersionedTable
from tests.support import add_parquet_file, to_multiset, crash, make_df, values

NOTES_SCHEMA = "id bigint, note string"


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, f"{tmp_path}/ledger", NOTES_SCHEMA, ["id"], block=10)


def local(location):
    return Path(location.removeprefix("file:"))


def cluster_session(settings):
    session = mock.Mock(conf={"spark.master": "yarn", **settings})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_ledger_keeps_first_row_per_key(spark, ledger):
    assert ledger.read().isEmpty()
    ledger.append_new(make_df(spark, NOTES_SCHEMA, [(1, "old"), (-15, "old")]))
    ledger.append_new(
        make_df(spark, NOTES_SCHEMA, [(1, "new"), (-15, "new"), (2, "new")])
    )
    assert to_multiset(ledger.read()) == Counter([(1, "old"), (-15, "old"), (2, "new")])


def test_ledger_lookup_prunes_partitions_by_batch_id_ranges(spark, ledger):
    ledger.append_new(make_df(spark, NOTES_SCHEMA, zip(range(50))))
    candidates = ledger.near(make_df(spark, NOTES_SCHEMA, [(3,), (41,), (999,)]))
    assert {local(file).parent.name for file in candidates.inputFiles()} == {
        "id_block=0",
        "id_block=4",
    }


def test_append_reads_stored_keys_once_when_tracking_out_of_order_duplicates(
    spark, tmp_path
):
    schema = "id bigint, place bigint"
    rows_read = spark.sparkContext.accumulator(0)
    ledger = Ledger(spark, str(tmp_path), schema, ["id"])
    ledger.append_new(make_df(spark, schema, [(1, 5), (2, 6)]))
    count_reads_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    with mock.patch.object(
        ledger, "near", return_value=ledger.read().filter(count_reads_udf("id"))
    ):
        ledger.append_new(make_df(spark, schema, [(1, 4), (3, 7)]), position="place")
    assert rows_read.value == 2
    assert to_multiset(ledger.read()) == Counter([(1, 5), (2, 6), (3, 7)])
    assert to_multiset(ledger.overtaken()) == Counter([(1, 4, 5)])


def test_ledger_lookup_for_sparse_late_rows_returns_only_nearby_ids(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger", "id bigint", ["id"], block=1000)
    ledger.append_new(spark.range(-10_000, 10_000, 2))
    late_df = spark.range(-9_500, 10_000, 1001)
    assert ledger.near(late_df).count() == 20 * 32
    ledger.append_new(late_df)
    assert values(ledger.read(), "id") == sorted(
        {*range(-10_000, 10_000, 2), *values(late_df, "id")}
    )


@pytest.mark.usefixtures("as_if_large")
def test_ledger_lookup_for_large_batch_reads_only_matching_id_ranges(spark, ledger):
    ledger.append_new(make_df(spark, NOTES_SCHEMA, [(-50,), (150_000,)]))
    assert values(ledger.near(spark.range(200_000)), "id") == [150_000]


def test_sparse_ids_share_partitions_using_persisted_block_size(spark, tmp_path):
    for ids in (
        spark.range(0),
        spark.range(0, 2 * 10**9, 4 * 10**6),
        spark.range(0, 10**8, 10**6),
    ):
        Ledger(spark, str(tmp_path), "id bigint", ["id"]).append_new(ids)
    stored = to_multiset(Ledger(spark, str(tmp_path), "id bigint", ["id"]).read())
    assert len(stored) == stored.total() == 575
    assert len(list(tmp_path.glob("id_block=*"))) <= 64


def test_task_output_from_crashed_append_is_not_committed(spark, ledger, tmp_path):
    add_parquet_file(
        tmp_path / "ledger/_temporary/0/task_1_0001_m_000000/id_block=0",
        NOTES_SCHEMA,
        [(1,)],
    )
    ledger.append_new(make_df(spark, NOTES_SCHEMA, [(1,), (2,)]))
    assert values(ledger.read(), "id") == [1, 2]


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(spark.range(1))
    with crash(VersionedTable, "_publish"):
        table.replace(spark.range(2))
    assert table.read().count() == 1
    table.replace(spark.range(3))
    assert (first_version.count(), table.read().count()) == (1, 3)


def test_merged_table_aggregates_batches_and_limits_directories_read(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    table.replace(spark.range(1))
    for batch_id in range(1, 19):
        table.merge(spark.range(batch_id, batch_id + 1), batch_id)
        assert table.ends_with(batch_id)
    assert len({local(file).parent for file in table.read().inputFiles()}) == 5

    assert table.retire(keep=1) == []
    assert values(table.read(), "id") == [sum(range(19))]
    assert table.ends_with(18) and len(list(tmp_path.glob("[0-9]*"))) == 1


def test_retired_versions_are_unreadable_and_retained_versions_survive_crash(
    spark, tmp_path
):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in range(10):
        table.merge(spark.range(1, 2), batch_id)
    for method_name in ("_touch", "leftovers"):
        with crash(VersionedTable, method_name):
            table.retire(keep=3)
        assert [values(table.read(version), "id") for version in (7, 8, 9)] == [
            [8],
            [9],
            [10],
        ]
    assert table.retire(keep=3) == []
    table.merge(spark.range(1, 2), 10)
    assert [values(table.read(version), "id") for version in table.versions()] == [
        [8],
        [9],
        [10],
        [11],
    ]
    with pytest.raises(FileNotFoundError, match="retired"):
        table.read(0)


def test_version_from_previous_application_is_retired_but_not_deleted(spark, tmp_path):
    with mock.patch("postbag.sources.versions._made_here", set()):
        first_version = VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    marker, data_dir = map(local, table.retire(keep=1))
    assert table.versions() == [1] and first_version.count() == 1
    marker.unlink()
    shutil.rmtree(data_dir)
    assert table.read().count() == 2 and not table.leftovers()


def test_scratch_space_is_removed_on_context_exit(spark):
    with Scratch(spark) as scratch:
        [file] = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        assert local(file).exists()
    assert not local(file).exists()


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/postbag-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session({}))
