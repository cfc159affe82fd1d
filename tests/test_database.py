"""Tests for JDBC reads and writes, using a Derby database embedded in the Spark session's JVM."""

import uuid
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from postbag import schemas
from postbag.jobs.publish import publish_outboxes
from postbag.sources.database import (
    Database,
    get_configured_database,
    read_table,
    write_table,
)
from tests.support import make_df, march_utc, values

KEYED_SCHEMA = "k bigint, n bigint"


@pytest.fixture
def database(spark):
    return get_configured_database(spark)


@pytest.fixture
def table():
    return f"test_{uuid.uuid4().hex}"


def count_rows_per_partition(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


def simulate_task_retries(writes):
    """Duplicate the next `writes` appends to simulate a task being retried after it commits."""
    original_write = Database.write
    remaining_retries = iter(range(writes))

    def write_with_duplicates(database, df, table, mode):
        original_write(database, df, table, mode)
        if mode == "append" and next(remaining_retries, None) is not None:
            original_write(database, df, table, mode)

    return mock.patch.object(Database, "write", write_with_duplicates)


@pytest.mark.parametrize("hot_key", [7, None])
def test_read_partitions_are_balanced_despite_key_gap_and_skew(
    spark, database, table, hot_key
):
    keys = [*range(1000), *range(5 * 10**9, 5 * 10**9 + 1000), *[hot_key] * 1000]
    write_table(
        make_df(spark, KEYED_SCHEMA, zip(keys, range(3000))), database, table, "append"
    )
    partition_sizes = count_rows_per_partition(
        read_table(spark, database, table, ["k", "n"], 10)
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 450


def test_filters_are_pushed_down(spark, database, table, capsys):
    write_table(spark.range(20), database, table, "append")
    read_table(spark, database, table, "id", 2).filter("id < 10").explain("formatted")
    assert "*LessThan(id,10)" in capsys.readouterr().out


def test_overwrite_replaces_rows_and_append_keeps_duplicates(spark, database, table):
    write_table(spark.range(5, 9), database, table, "overwrite", writers=1)
    write_table(spark.range(2), database, table, "overwrite", writers=5)
    write_table(spark.range(3), database, table, "append")
    assert values(database.read(spark, table), "id") == [0, 0, 1, 1, 2]
    with pytest.raises(ValueError, match="mode"):
        write_table(spark.range(3), database, table, "merge")


def test_task_retry_does_not_duplicate_rows(spark, database, table):
    for batch_df in (spark.range(3), spark.range(3, 9)):
        with simulate_task_retries(writes=1):
            write_table(batch_df, database, table, "append")
    assert values(database.read(spark, table), "id") == list(range(9))


def test_append_commits_rows_in_bounded_transactions(spark, database, table):
    write_table(spark.range(0), database, table, "append")
    with database.transaction(spark) as statement:
        statement.execute(f'ALTER TABLE {table} ADD CHECK ("id" <> 25)')
    with pytest.raises(Py4JJavaError, match="constraint"):
        write_table(
            spark.range(40, numPartitions=1), database, table, "append", chunk_rows=10
        )
    assert values(database.read(spark, table), "id") == [*range(20), *range(30, 40)]


def test_schema_qualified_table_is_overwritten_in_place(spark, database, table):
    for row_count in (3, 2):
        write_table(spark.range(row_count), database, f'other."{table}.x"', "overwrite")
    assert database.count(spark, f'other."{table}.x"') == 2


def test_failed_overwrite_leaves_table_unchanged(spark, database, table):
    write_table(spark.range(2), database, table, "append")
    with simulate_task_retries(writes=99), pytest.raises(
        RuntimeError, match="unchanged"
    ):
        write_table(spark.range(5), database, table, "overwrite")
    assert values(database.read(spark, table), "id") == [0, 1]


def test_publishes_outbox_directly_from_database(spark, database, table, tmp_path):
    def insert_and_publish(event_id):
        event_df = make_df(
            spark, schemas.OUTBOX, [(event_id, 1, "thing.changed", march_utc(1))]
        )
        write_table(event_df, database, table, "append")
        outboxes = {"a": read_table(spark, database, table, "id", 2)}
        opt_in_df = make_df(spark, schemas.HEADER_OPT_IN, [])
        return publish_outboxes(
            outboxes, opt_in_df, f"{tmp_path}/ledger", f"{tmp_path}/quarantine"
        )

    assert values(insert_and_publish(2), "event_id") == [2]
    assert values(insert_and_publish(1), "event_id") == [1]


def test_database_url_is_required_on_a_cluster():
    with pytest.raises(ValueError, match="database.url"):
        get_configured_database(mock.Mock(conf={"spark.master": "yarn"}))
