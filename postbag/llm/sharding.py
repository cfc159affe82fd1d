"""Hilbert curve sharding, so that a filter on any of several columns skips most files.

Uses only built-in expressions. Only quantile boundaries and per-task totals leave the executors.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from postbag.functions.integers import quotient
from postbag.session import get_shuffle_partitions
from postbag.sources.scratch import materialize


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str | None = None,
    key: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, the row's gapless zero-based position in its shard.

    Each dimension, of any orderable type, is quantised to `2**bits` levels by its exact quantiles.
    Rows are sorted by the Hilbert index of their levels, then by `key`, and split into contiguous
    shards whose row counts differ by at most one. With a `weight` column, each shard's total weight
    is instead within one row's weight of the mean; a weight that is null or below 1 counts as 1.

    Nulls sort first. Ties and duplicate rows get consecutive slots and may span shards, so hot
    values cause no skew. Input columns with the same names as the added columns are replaced, and
    all others are preserved. Empty input returns no rows.
    """
    if num_shards < 1 or bits < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need at least one shard, and 1 to 63 bits over all dimensions"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points_df = df.select(
        struct("*").alias("row"),
        col(key).alias("key"),
        (greatest(weight, lit(1)) if weight else lit(1)).cast("bigint").alias("weight"),
        *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    indexed_df = with_hilbert_index(_quantise(points_df, axes, bits), axes, bits).drop(
        *axes
    )
    sum_exprs = {"position": lit(1), "weight_before": col("weight")}
    ranked_df, totals = _with_prefix_sums(
        indexed_df, ["curve_index", "key", "weight"], sum_exprs
    )

    total = max(totals["weight_before"], 1)
    shard = expr(f"cast(weight_before as decimal(38)) * {num_shards} div {total}").cast(
        "int"
    )
    sharded_df = ranked_df.withColumn("shard", shard)
    if weight:
        shard_starts_df = sharded_df.groupBy("shard").agg(
            F.min("position").alias("first")
        )
        sharded_df = sharded_df.join(broadcast(shard_starts_df), "shard")
    else:
        start = expr(
            f"(cast(shard as decimal(38)) * {total} + {num_shards - 1}) div {num_shards}"
        )
        sharded_df = sharded_df.withColumn("first", start)
    output_row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first"))
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, dimensions: Sequence[str], path: str, file_rows: int = 250_000
) -> DataFrame:
    """Write Parquet to a new directory, partitioned by shard, with one file per `file_rows` slots.

    A shard's files are written in parallel, and each holds a contiguous curve range in slot order.
    Returns one row per `file` with its `shard`, `first_slot`, `rows`, and the `min_*` and `max_*`
    of each dimension. These are the statistics that Parquet readers use for data skipping.
    """
    chunks_df = df.repartition("shard", quotient("slot", file_rows))
    # Only a shard's last chunk is partial, so a task with several chunks writes one file for each.
    writer = chunks_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", file_rows
    )
    writer.partitionBy("shard").parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    file_path = written_df.metadataColumn("_metadata")["file_path"].alias("file")
    min_aggs = (F.min(name).alias(f"min_{name}") for name in dimensions)
    max_aggs = (F.max(name).alias(f"max_{name}") for name in dimensions)
    slot_aggs = F.min("slot").alias("first_slot"), count("*").alias("rows")
    return written_df.groupBy("shard", file_path).agg(*slot_aggs, *min_aggs, *max_aggs)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add `curve_index` for integer coordinates below `2**bits`, overwriting the `axes` columns.

    Implements Skilling's transform ("Programming the Hilbert curve", 2004). From the top bit down,
    each axis either inverts the lower bits of the first axis or swaps them with its own. The
    interleaved bits are then the Gray code of the index.
    """
    first_axis = axes[0]
    for bit in reversed(range(1, bits)):
        low_mask = 2**bit - 1
        for axis in axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: expr(f"{axis} ^ if({is_set}, 0, {diff_bits})")}
            updates[first_axis] = expr(
                f"{first_axis} ^ if({is_set}, {low_mask}, {diff_bits})"
            )
            df = df.withColumns(updates)
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {bit * len(axes) + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", expr(interleaved))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", expr(f"curve_index ^ (curve_index >> {shift})")
        )
    return df


def _quantise(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace each value with its quantile level in `bits` bits, using the midrank for ties."""
    counts_df = df.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("dimension"), count("*").alias("rows")
    )
    ranked_df, totals = _with_prefix_sums(
        counts_df, ["dimension", *axes], {"before": col("rows")}
    )
    row_count = max(totals["before"] // len(axes), 1)
    level = floor((col("before") % row_count + col("rows") / 2) / row_count * 2**bits)
    mins_df = ranked_df.groupBy(level.alias("level")).agg(
        *(F.min(axis).alias(axis) for axis in axes)
    )

    def collect_bounds(axis: str) -> Column:
        bound = when(isnotnull(axis), struct("level", col(axis).alias("low")))
        return sort_array(collect_list(bound)).alias(axis)

    bounds_df = materialize(mins_df.agg(*map(collect_bounds, axes)))
    for axis in axes:
        with_bounds_df = df.withColumn("steps", bounds_df.select(axis).scalar())
        df = with_bounds_df.withColumn(
            axis, _find_quantile_level(col(axis), col("steps"), bits)
        )
    return df.drop("steps")


def _find_quantile_level(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the last level whose lower bound is at most `value`."""

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(bounds, index + stride)["low"] <= value
        return when(can_advance, index + stride).otherwise(index)

    strides = lit([2**bit for bit in range(bits, -1, -1)])
    return coalesce(get(bounds, aggregate(strides, lit(-1), advance))["level"], lit(0))


def _with_prefix_sums(
    df: DataFrame, sort_cols: Sequence[str], values: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global exclusive prefix sum for each of `values`, and also return their totals.

    Rows are materialized with their range partition id, so retried tasks see the same partitioning.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    ranged_df = materialize(
        df.repartitionByRange(num_partitions, *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    sums_df = ranged_df.groupBy("range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    range_sums = {row["range"]: row for row in sums_df.collect()}
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, value in values.items():
        subtotals = (
            range_sums[i][name] if i in range_sums else 0 for i in range(num_partitions)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        # As JSON, thousands of offsets form a single literal that the optimizer parses once.
        partition_offset = from_json(lit(str(offsets)), "array<bigint>")[col("range")]
        columns[name] = partition_offset + F.sum(value).over(window) - value
    return (
        ranged_df.repartitionById(num_partitions, "range").withColumns(columns),
        totals,
    )
