"""Compare table snapshots and bootstrap replicas from them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

from postbag.functions.compare import is_distinct_from, join_flagged_names
from postbag.functions.integers import floor_to_multiple
from postbag.operators.changes import (
    is_effective_change,
    row_image,
    logged_columns,
    filter_row_changes,
    value_columns,
)
from postbag.operators.picks import first_per_key


def validate_primary_keys(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise `ValueError` if any of the named tables has a null or duplicate key."""
    key_dfs = (df.select(key, lit(name).alias("table")) for name, df in tables.items())
    violation = (
        reduce(DataFrame.union, key_dfs)
        .groupBy(key, "table")
        .count()
        .filter(col(key).isNull() | (col("count") > 1))
        .orderBy(key, "table")
        .first()
    )
    if violation:
        problem = (
            "a null key"
            if violation[key] is None
            else f"the repeated key {violation[key]!r}"
        )
        raise ValueError(f"{violation['table']} has {problem} in {key}")


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: str, compared: Sequence[str] | None = None
) -> DataFrame:
    """Compute the change log that transforms the `before` snapshot into `after`.

    Fails fast on a null or duplicate key. A row counts as updated if any of the `compared`
    columns (all by default) differs. The log always includes every column.
    """
    validate_primary_keys({"the old version": before, "the new version": after}, key)
    columns = value_columns(before, key)

    def select_image(df: DataFrame, prefix: str) -> DataFrame:
        values = (col(column).alias(f"{prefix}_{column}") for column in columns)
        return df.select(key, struct(*values).alias(prefix))

    op = (
        when(col("before").isNull(), "I")
        .when(col("after").isNull(), "D")
        .otherwise("U")
    )
    return (
        select_image(before, "before")
        .join(select_image(after, "after"), key, "full")
        .select(key, op.alias("op"), "before.*", "after.*")
        .filter(is_effective_change(columns if compared is None else compared))
    )


def describe_drift(diff: DataFrame, key: str) -> DataFrame:
    """Classify each row of a replica-to-source diff as 'missing', 'extra' or 'differs'."""
    op = col("op")
    drift = when(op == "I", "missing").when(op == "D", "extra").otherwise("differs")
    mismatch_flags = {
        name: is_distinct_from(f"before_{name}", f"after_{name}")
        for name in logged_columns(diff)
    }
    differing_columns = when(op == "U", join_flagged_names(mismatch_flags))
    return diff.select(
        key, drift.alias("drift"), differing_columns.alias("differing_columns")
    )


def find_key_violations(
    export: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find null and duplicate keys in an export, with the number of distinct rows for each."""
    variants = export.groupBy(key, *columns).agg(
        count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )
    problem = when(col(key).isNull(), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    return (
        variants.groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("variants"),
            F.min("first_row_no").alias("first_row_no"),
            F.max("last_row_no").alias("last_row_no"),
        )
        .select(problem.alias("problem"), "*")
        .filter(col("problem").isNotNull())
    )


def compute_range_digests(
    table: DataFrame, key: str, range_size: int = 1000
) -> DataFrame:
    """Compute a row count and content digest for each range of `range_size` keys.

    The digest is derived from the sums of two 64-bit hashes per row, so it is independent of row
    order and allows partial aggregation before the shuffle.
    """
    # Include null flags: Spark's hash skips nulls, so it would not detect a value moving to an
    # adjacent null column.
    hash_inputs = [
        expr for name in sorted(table.columns) for expr in (isnull(name), col(name))
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    return table.groupBy(
        floor_to_multiple(col(key), range_size).alias("range_start")
    ).agg(count("*").alias("rows"), md5(concat_ws(",", *hash_sums)).alias("digest"))


def compare_digests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two `compute_range_digests` results and flag matching ranges as `in_sync`."""
    return (
        old.withColumnsRenamed({"rows": "old_rows", "digest": "old_digest"})
        .join(
            new.withColumnsRenamed({"rows": "new_rows", "digest": "new_digest"}),
            "range_start",
            "full",
        )
        .fillna(0, ["old_rows", "new_rows"])
        .select("range_start", "old_rows", "new_rows", "old_digest", "new_digest")
        .withColumn("in_sync", ~is_distinct_from("old_digest", "new_digest"))
    )


def catch_up_export(export: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Build a consistent snapshot from a chunked export taken during concurrent writes.

    Each export row reflects the log up to its `read_lsn` and is superseded by any later change.
    `log` must start after the export's minimum `read_lsn`. `from_log` and `last_lsn` record each
    row's source. Deleted rows are kept as tombstones (`deleted`), so that a late-arriving change
    cannot restore them. Export rows with a null key are dropped.
    """
    columns = logged_columns(log)
    export_rows = export.filter(col(key).isNotNull()).select(
        key,
        *columns,
        col("read_lsn").alias("last_lsn"),
        lit(False).alias("deleted"),
        lit(False).alias("from_log"),
        "row_no",
    )
    log_rows = filter_row_changes(log).select(
        key,
        *row_image("after", columns),
        col("lsn").alias("last_lsn"),
        (col("op") == "D").alias("deleted"),
        lit(True).alias("from_log"),
    )
    candidates = export_rows.unionByName(log_rows, allowMissingColumns=True)
    latest = first_per_key(
        candidates, [key], [desc("last_lsn"), desc_nulls_last("row_no")]
    )
    return latest.drop("row_no")
