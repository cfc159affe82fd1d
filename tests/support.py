"""Test helpers for building small inputs, comparing results and injecting failures."""

import itertools
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from postbag import schemas
from postbag.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map": pa.map_(pa.string(), pa.string()),
}

_file_times = itertools.count(1_700_000_000)


def march_utc(day: int, **delta: float) -> datetime:
    """Return midnight UTC on a day in March 2025, offset by `timedelta` keyword arguments."""
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(**delta)


def event(offset: int, event_id: int, **overrides) -> dict:
    """Build an event feed row."""
    defaults = {
        "producer": "a",
        "entity_id": 1,
        "event_type": "thing.changed",
        "payload": "{}",
    }
    timestamps = {"occurred_at": march_utc(1), "received_at": march_utc(1)}
    return {
        "feed_offset": offset,
        "event_id": event_id,
        **defaults,
        **timestamps,
        **overrides,
    }


def change(lsn: int, op: str, account_id: int, **overrides) -> dict:
    """Build an account change log row."""
    defaults = {"tx_id": lsn, "tx_size": 1, "committed_at": march_utc(1, seconds=lsn)}
    return {"lsn": lsn, "op": op, "account_id": account_id, **defaults, **overrides}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields default to null."""
    columns = (
        part.split() for part in schema.replace("<string, string>", "").split(",")
    )
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in columns}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(folder, schema: str, rows) -> None:
    """Add a Parquet file to a folder, with a later mtime than any previously added file."""
    mtime = next(_file_times)
    path = Path(folder) / f"{mtime}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    os.utime(path, (mtime, mtime))


def to_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return sorted(value for (value,) in to_multiset(df, column).elements())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each standard table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(table_path(folder, name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def assert_equals_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame matches the query's columns and rows, including duplicates."""
    expected = connect_duckdb(folder).sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == Counter(expected.fetchall())


@contextmanager
def crash(owner, method: str, call: int = 1, after: bool = False):
    """Inject a failure just before or after a method's nth call and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("planned crash")

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="planned crash"):
            yield
