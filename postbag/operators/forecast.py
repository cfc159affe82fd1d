"""Forecast hourly event volume to size relays and find low-traffic hours for restarts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from postbag.functions import utc
from postbag.functions.integers import quotient

_HOURS_PER_WEEK = 168
_FULL_WEIGHT = 1_000_000


def hourly_volume(feed: DataFrame) -> DataFrame:
    """Count distinct feed offsets per producer and arrival hour as `volume`."""
    return feed.groupBy(
        "producer", utc.hour_start("received_at").alias("hour_start")
    ).agg(count_distinct("feed_offset").alias("volume"))


def forecast_week(
    volumes: DataFrame, start: datetime, half_life_weeks: int = 8
) -> DataFrame:
    """Return a `forecast` per producer for each of the 168 hours from `start`.

    `start` must be on the hour. All volumes before it are used and the rest are ignored. Each week
    is scaled to the level of the latest week. Its weight halves every `half_life_weeks` and is
    reduced further if its volume was lower than the latest week's.

    The scaled weeks give a smoothed baseline: an hour-of-day profile times a weekday factor. Each
    hour's forecast is the weighted median of its historical values and the baseline, whose weight
    is the sum of their weights minus the largest. The forecast therefore deviates from the baseline
    only where every recent week did, preserving weekly peaks but not noise or one-off spikes.
    """
    start_us = unix_micros(lit(start))
    history = volumes.filter(col("hour_start") < lit(start)).select(
        "producer",
        quotient(unix_micros("hour_start") - start_us, utc.HOUR_US).alias("hour"),
        "volume",
    )

    def producer_window(*columns: str) -> WindowSpec:
        return Window.partitionBy("producer", *columns)

    def weighted_weekday_sum(column: str) -> Column:
        return F.sum(col(column) * col("weight")).over(producer_window("weekday"))

    latest_level = avg(when(col("week") == -1, col("calm"))).over(producer_window())
    growth = try_divide(latest_level, avg("calm").over(producer_window("week")))
    week_weight = F.pow(2, (col("week") + 1) / half_life_weeks) / greatest(
        growth, lit(1)
    )
    scaled_columns = {
        "scaled": col("volume") * growth,
        "calm": col("calm") * growth,
        "weight": when(
            isnotnull(col("volume") * growth), floor(week_weight * _FULL_WEIGHT) + 1
        ),
    }
    weekday_factor = try_divide(
        weighted_weekday_sum("calm"), weighted_weekday_sum("shape")
    )
    baseline = coalesce(col("shape") * weekday_factor, "shape", lit(0.0))
    hour_window = producer_window("hour_of_week")
    baseline_weight = F.sum("weight").over(hour_window) - F.max("weight").over(
        hour_window
    )
    # Rows in the forecast week (week 0) carry the baseline's weight in the median.
    sample_weight = when(col("week") == 0, greatest(baseline_weight, lit(1))).otherwise(
        col("weight")
    )
    hour_start = timestamp_micros(start_us + col("hour_of_week") * utc.HOUR_US)
    return (
        _build_hourly_grid(history)
        .withColumn("calm", _cap_outliers("volume", producer_window("hour_of_day")))
        .withColumns(scaled_columns)
        .withColumn(
            "shape",
            _weighted_quartile_mean("scaled", "weight", producer_window("hour_of_day")),
        )
        .withColumns(
            {"vote": coalesce("scaled", baseline), "votes": zeroifnull(sample_weight)}
        )
        .groupBy("producer", "hour_of_week")
        .agg(F.round(percentile("vote", 0.5, col("votes")), 3).alias("forecast"))
        .select("producer", hour_start.alias("hour_start"), "forecast")
    )


def _build_hourly_grid(history: DataFrame) -> DataFrame:
    """Build an hourly grid per producer for weeks with data, the latest week and the forecast week.

    The grid starts at the producer's first hour and has at most 8,784 rows per producer per year,
    regardless of feed size.
    """
    hour = col("hour")
    weeks = array_union(collect_set(floor(hour / _HOURS_PER_WEEK)), lit([-1, 0]))
    week_start = col("week") * _HOURS_PER_WEEK
    hours = sequence(greatest(week_start, "since"), week_start + _HOURS_PER_WEEK - 1)
    return (
        history.groupBy("producer")
        .agg(F.min(hour).alias("since"), weeks.alias("weeks"))
        .select("producer", "since", explode("weeks").alias("week"))
        .withColumn("hour", explode(hours))
        .join(history, ["producer", "hour"], "left")
        .withColumns(
            {
                "volume": when(hour < 0, zeroifnull("volume")),
                "weekday": pmod(floor(hour / 24), lit(7)),
                "hour_of_day": pmod(hour, lit(24)),
                "hour_of_week": pmod(hour, lit(_HOURS_PER_WEEK)),
            }
        )
    )


def _cap_outliers(value_col: str, window: WindowSpec) -> Column:
    """Cap values at twice the window's 85th percentile plus one, preserving nulls."""
    upper_bound = 2 * percentile(value_col, 0.85).over(window) + 1
    return when(col(value_col).isNotNull(), least(value_col, upper_bound))


def _weighted_quartile_mean(
    value_col: str, weight_col: str, window: WindowSpec
) -> Column:
    """Return the mean of the weighted quartiles, which is robust to occasional spikes."""
    quartiles = percentile(value_col, [0.25, 0.5, 0.75], zeroifnull(weight_col)).over(
        window
    )
    return (quartiles[0] + quartiles[1] + quartiles[2]) / 3
