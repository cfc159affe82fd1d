"""Tests that sliced scans and joins match native Spark results while keeping slices small."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, nullif, struct, to_json, when

from postbag.operators import slices
from postbag.operators.picks import first_per_key
from postbag.session import MAX_BROADCAST_BYTES_KEY, overridden
from tests.support import to_multiset, values

NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Skewed data: key 0 has half the rows and key 1 a sixth. Some slices have only null values."""
    row_id = col("id")
    key = (
        when(row_id % 2 == 0, 0)
        .when(row_id % 3 == 0, 1)
        .when(row_id % 101 != 0, row_id % 200)
    )
    value = when(
        (row_id % 7 != 0) & ~row_id.between(1000, 2000), F.hash(row_id) % 1000
    ).cast("bigint")
    position = nullif(row_id, lit(0)) - 100
    return (
        spark.range(NUM_ROWS)
        .select(key, position, value)
        .toDF("key", "position", "value")
    )


@pytest.mark.parametrize("slice_rows", [2, NUM_ROWS])
def test_sliced_scans_match_native_window_functions(spark, rows, slice_rows):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("position")
    running_window, preceding_window = (
        ordered_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    cases = [
        (slices.running_count(), F.row_number().over(ordered_window)),
        (slices.running_sum("value"), F.sum("value").over(running_window)),
        (slices.running_max("value"), F.max("value").over(running_window)),
        (slices.max_before("value"), F.max("value").over(preceding_window)),
        (slices.max_after("value"), F.max("value").over(following_window)),
        (slices.min_after("value"), F.min("value").over(following_window)),
        (slices.sum_after("value"), F.sum("value").over(following_window)),
        (slices.key_sum("value"), F.sum("value").over(key_window)),
        (slices.key_min("value"), F.min("value").over(key_window)),
        (slices.lag_struct("value"), lag(struct("value")).over(ordered_window)),
        (slices.lead_struct("value"), lead(struct("value")).over(ordered_window)),
    ]
    scans, window_exprs = (
        {f"c{i}": expr for i, expr in enumerate(exprs)} for exprs in zip(*cases)
    )
    with overridden(spark, {slices.MIN_SLICE_ROWS_KEY: str(slice_rows)}):
        scanned = slices.Slices(rows, ["key"], ["position"]).scan(rows, **scans)
    row_json = to_json(struct(*rows.columns, *scans))
    assert to_multiset(scanned, row_json) == to_multiset(
        rows.withColumns(window_exprs), row_json
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_into_small_slices(rows):
    scanned = slices.Slices(rows, ["key"], ["position"]).scan(
        rows, n=slices.running_count()
    )
    assert max(values(scanned.groupBy("key", "_slice").count(), "count")) < NUM_ROWS / 8


@pytest.mark.usefixtures("as_if_large")
def test_slicing_scales_to_thousands_of_shuffle_partitions(spark):
    df = spark.range(20_000).select((col("id") % 2).alias("key"), "id")
    with overridden(spark, {"spark.sql.shuffle.partitions": "8000"}):
        fine_slices = slices.Slices(df, ["key"], ["id"])
    scanned = fine_slices.scan(df, n=slices.running_count())
    assert scanned.select("_slice").distinct().count() > 4000
    assert to_multiset(scanned, "id", "n") == Counter(
        (n, n // 2 + 1) for n in range(20_000)
    )


@pytest.mark.usefixtures("as_if_large")
def test_slice_boundaries_from_another_table_give_same_result(rows):
    subset = rows.filter(~col("position").between(300, 2500))
    scanned = slices.Slices(rows, ["key"], ["position"]).scan(
        subset, n=slices.running_count()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    assert to_multiset(slices.drop_slice_column(scanned)) == to_multiset(
        subset.withColumn("n", row_number)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sliced_join_matches_native_join(spark, rows, how):
    lookup_df = spark.range(0, 100, 3).select(
        col("id").alias("key"), col("id").alias("extra")
    )
    joined = slices.sliced_join(rows, lookup_df, ["key"], "position", how)
    assert to_multiset(joined) == to_multiset(rows.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width, broadcast", [(1, True), (5000, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, rows, capsys, width, broadcast
):
    lookup_df = spark.range(5).select(
        col("id").alias("key"), lit("x" * width).alias("extra")
    )
    with overridden(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        slices.lookup_join(rows, lookup_df, ["key"], "position").explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcast


def test_first_per_key_reduces_rows_before_shuffle(rows, capsys):
    first_per_key(rows, ["key"], ["position"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
