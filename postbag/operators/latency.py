"""Delivery latency and backlog metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    stack,
    when,
)

from postbag.functions import utc
from postbag.operators.delivery import with_first_delivery
from postbag.operators.slices import Slices, key_sum, running_sum
from postbag.schemas import EVENT_KEY
from postbag.sources.scratch import materialize


def delivery_lag(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum delivery lag per producer and day.

    Lag is measured from `occurred_at` to the first delivery. Lags are ranked with a sliced scan
    because Spark's exact percentile would hold all of a group's values in one task's memory.
    """
    group_keys = ["producer", "event_day"]
    day = utc.day("occurred_at").alias("event_day")
    lags = materialize(
        with_first_delivery(events, ledger).select(
            *EVENT_KEY, day, _lag_micros().alias("lag")
        )
    )
    delivered_flag = isnotnull("lag").cast("int")
    ranked = Slices(lags, group_keys, ["lag", "event_id"]).scan(
        lags, rank=running_sum(delivered_flag), total=key_sum(delivered_flag)
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("total") * percent
        return F.min(when(reaches_percentile, col("lag"))).alias(f"p{percent}_us")

    return ranked.groupBy(*group_keys).agg(
        count("*").alias("event_count"),
        count("lag").alias("delivered_count"),
        compute_percentile(50),
        compute_percentile(99),
        F.max("lag").alias("max_us"),
    )


def approx_lag_quantiles(
    events: DataFrame, ledger: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per producer and event type using mergeable sketches.

    Each estimate's rank is accurate to within `rank_error` times the group size.
    """
    percents = (50, 95, 99)
    estimates = percentile_approx(
        "lag", [p / 100 for p in percents], int(1 / rank_error)
    )

    def clamp_estimate(index: int) -> Column:
        # The sketch stores doubles, so a lag of centuries can round to outside the observed range.
        return greatest(F.min("lag"), least(estimates[index], F.max("lag")))

    return (
        with_first_delivery(events, ledger, "inner")
        .withColumn("lag", _lag_micros())
        .groupBy("producer", "event_type")
        .agg(
            count("*").alias("delivered_count"),
            *(
                clamp_estimate(index).alias(f"p{percent}_us")
                for index, percent in enumerate(percents)
            ),
        )
    )


def backlog_by_hour(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute backlog inflow, outflow, closing size and peak size per producer and active hour.

    An event enters the backlog on first arrival and is cleared on first delivery, or immediately if
    the delivery timestamp precedes the arrival.
    """
    timestamp = col("instant")
    delta = col("step")
    running_backlog = col("level")
    arrivals = feed.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
    cleared_at = when(
        isnotnull("delivered_at"), greatest("received_at", "delivered_at")
    )
    stacked_deltas = stack(lit(2), "received_at", lit(1), cleared_at, lit(-1))
    deltas = materialize(
        with_first_delivery(arrivals, ledger)
        .select(*EVENT_KEY, stacked_deltas.alias("instant", "step"))
        .filter(timestamp.isNotNull())
    )
    # Decrements sort first on timestamp ties, so the backlog after an arrival is never overstated.
    order_by = ["instant", "step", "event_id"]
    hourly_stats = (
        Slices(deltas, ["producer"], order_by)
        .scan(deltas, level=running_sum(delta))
        .groupBy("producer", utc.hour_start(timestamp).alias("hour_start"))
        .agg(
            count_if(delta > 0).alias("entered"),
            count_if(delta < 0).alias("cleared"),
            F.max(when(delta > 0, running_backlog)).alias("after_entries"),
            F.sum(
                when(timestamp > utc.hour_start(timestamp), delta).otherwise(0)
            ).alias("growth"),
        )
    )
    # A plain window is safe here because each producer has only one row per hour.
    cumulative_window = Window.partitionBy("producer").orderBy("hour_start")
    opening_backlog = col("backlog") - col("growth")
    return (
        hourly_stats.withColumn(
            "backlog", F.sum(col("entered") - col("cleared")).over(cumulative_window)
        )
        .withColumn("peak_backlog", greatest(opening_backlog, "after_entries"))
        .drop("after_entries", "growth")
    )


def _lag_micros() -> Column:
    return utc.micros_between("occurred_at", "delivered_at")
