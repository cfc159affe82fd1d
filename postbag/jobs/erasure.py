"""Erase the personal data of deleted accounts while preserving every row, key and position."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    map_filter,
    size,
    when,
)
from pyspark.sql.types import MapType

from postbag.operators.changes import get_latest_changes
from postbag.operators.slices import lookup_join, filter_by_keys
from postbag.sources.scratch import Scratch
from postbag.sources.versions import VersionedTable

_SUBJECT, _DOOMED = "_subject", "_doomed"


@dataclass(frozen=True)
class ErasureTarget:
    """A table whose `columns` contain personal data for the `account` each row references, if any.

    `row_key` identifies a row in the report. If rows are copies of events, `event` identifies the
    event across all tables: when any copy references an erased account, every copy is erased.
    """

    rows: DataFrame
    row_key: str
    account: Column
    columns: Sequence[str]
    event: Column | None = None


def find_deleted_accounts(change_log_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose latest change is a delete."""
    return get_latest_changes(change_log_df, key).filter(col("op") == "D").select(key)


def erase_accounts(
    accounts_df: DataFrame, tables: Mapping[str, ErasureTarget], path: str
) -> DataFrame:
    """Write each table under `path`, erasing data for accounts in the single-column `accounts_df`.

    Erased values become null and erased maps become empty. A version is committed only after it is
    read back to verify the row count and that none of the data remains. The report is written last
    and returned, with the `table_name`, `row_key` and `values_erased` count for each changed row.

    The inputs and any earlier versions still contain the data until their owner deletes them.
    """
    spark, report_dfs = accounts_df.sparkSession, []
    with Scratch(spark) as scratch:
        accounts_df = scratch.keep(accounts_df.toDF(_SUBJECT).dropna().distinct())
        event_tables = [table for table in tables.values() if table.event is not None]
        event_dfs = (_get_account_events(accounts_df, table) for table in event_tables)
        events_df = scratch.keep(
            reduce(DataFrame.union, event_dfs, accounts_df.limit(0)).distinct()
        )
        for name, table in tables.items():
            erasure_keys_df = accounts_df if table.event is None else events_df
            flagged_df = _flag_rows_to_erase(table.rows, table, erasure_keys_df)
            erased_df = flagged_df.withColumns(
                {column: _erased(table, column) for column in table.columns}
            )
            VersionedTable(spark, f"{path}/{name}").replace(
                erased_df.select(*table.rows.columns),
                partial(_verify_erasure, name, table, erasure_keys_df),
            )
            counts_df = flagged_df.select(
                lit(name).alias("table_name"),
                col(table.row_key).alias("row_key"),
                _count_values_to_erase(table).alias("values_erased"),
            )
            report_dfs.append(counts_df.filter(col("values_erased") > 0))
        report_df = reduce(DataFrame.union, report_dfs).distinct()
        return VersionedTable(spark, f"{path}/report").replace(report_df)


def _get_account_events(accounts_df: DataFrame, table: ErasureTarget) -> DataFrame:
    event_accounts_df = table.rows.select(
        table.event.alias("event"), table.account.alias(_SUBJECT)
    ).dropna()
    return filter_by_keys(event_accounts_df, accounts_df).select("event")


def _flag_rows_to_erase(
    rows: DataFrame, table: ErasureTarget, doomed: DataFrame
) -> DataFrame:
    keyed_df = rows.withColumn(
        _SUBJECT, table.account if table.event is None else table.event
    )
    lookup_df = doomed.withColumn(_DOOMED, lit(True))
    return lookup_join(keyed_df, lookup_df, [_SUBJECT], spread_by=None, how="left")


def _erased(table: ErasureTarget, column: str) -> Column:
    empty_value = (
        map_filter(column, lambda _, __: lit(False)) if _is_map(table, column) else None
    )
    return when(col(_DOOMED), empty_value).otherwise(col(column))


def _count_values_to_erase(table: ErasureTarget) -> Column:
    def has_content(column: str) -> Column:
        return size(column) > 0 if _is_map(table, column) else isnotnull(column)

    return sum(
        when(col(_DOOMED) & has_content(column), 1).otherwise(0)
        for column in table.columns
    )


def _is_map(table: ErasureTarget, column: str) -> bool:
    return isinstance(table.rows.schema[column].dataType, MapType)


def _verify_erasure(
    name: str, table: ErasureTarget, doomed: DataFrame, written: DataFrame
) -> None:
    aggregates = count("*"), count_if(_count_values_to_erase(table) > 0)
    row_count, unerased_count = (
        _flag_rows_to_erase(written, table, doomed).agg(*aggregates).first()
    )
    if unerased_count or row_count != table.rows.count():
        raise ValueError(
            f"{name} was written with {row_count} rows, {unerased_count} of them not erased"
        )
