"""Evaluate relay and consumer settings against historical data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from postbag.functions import utc
from postbag.functions.integers import quotient
from postbag.operators.slices import (
    Slices,
    key_min,
    key_sum,
    running_product,
    running_sum,
    sum_after,
)
from postbag.schemas import ENTITY_KEY, EVENT_KEY
from postbag.sources.scratch import materialize


def evaluate_dedupe_windows(feed: DataFrame, windows_s: Sequence[int]) -> DataFrame:
    """Count missed duplicates and late events per producer and candidate deduplication window.

    `missed_repeats_at_most` counts duplicates that arrive more than `window_s` seconds after the
    event's first arrival. A consumer that never refreshes an id's TTL misses all of them; one that
    does misses slightly fewer. `late_events` counts events that first arrive more than `window_s`
    seconds after they occurred, which a watermark with that delay may drop. Each distinct
    `feed_offset` is one arrival.
    """
    arrivals = feed.select(
        *EVENT_KEY, "feed_offset", "occurred_at", "received_at"
    ).distinct()
    is_first = col("feed_offset") == col("first.feed_offset")
    window_start = when(is_first, col("occurred_at")).otherwise(
        col("first.received_at")
    )

    def build_metrics(window_s: int) -> Column:
        exceeds_window = (
            utc.micros_between(window_start, "received_at") > window_s * utc.SECOND_US
        )
        return struct(
            lit(window_s).cast("bigint").alias("window_s"),
            count_if(is_first).alias("event_count"),
            count_if(is_first & exceeds_window).alias("late_events"),
            count_if(~is_first).alias("repeats"),
            count_if(~is_first & exceeds_window).alias("missed_repeats_at_most"),
        )

    return (
        Slices(feed, EVENT_KEY, ["feed_offset"])
        .scan(arrivals, first=key_min(struct("feed_offset", "received_at")))
        .groupBy("producer")
        .agg(array(*map(build_metrics, windows_s)).alias("windows"))
        .select("producer", inline("windows"))
    )


def evaluate_grace_periods(runs: DataFrame, now: datetime) -> DataFrame:
    """Estimate the fraction of each producer's relays that shut down cleanly within `grace_s`.

    Drain time is measured in seconds from the shutdown signal. Killed and still-draining runs are
    right-censored. Excluding them would bias the result toward short grace periods, so
    `clean_share` is the Kaplan-Meier estimate. Returns one row for each second in which any of the
    runs at risk (`draining`) exited successfully (`clean`) or were censored (`cut_off`).
    """
    drain_us = utc.micros_between("signalled_at", coalesce("ended_at", lit(now)))
    drain_s = quotient(drain_us + (utc.SECOND_US - 1), utc.SECOND_US)
    is_clean = col("ended_at").isNotNull() & col("exit_code").eqNullSafe(0)
    per_second = materialize(
        runs.filter(drain_us >= 0)
        .groupBy("producer", drain_s.alias("grace_s"))
        .agg(count_if(is_clean).alias("clean"), count_if(~is_clean).alias("cut_off"))
    )
    slices = Slices(per_second, ["producer"], ["grace_s"])
    run_count = col("clean") + col("cut_off")
    at_risk = slices.scan(per_second, later=sum_after(run_count)).withColumn(
        "draining", run_count + zeroifnull("later")
    )
    survival = slices.scan(
        at_risk, left=running_product(1 - col("clean") / col("draining"))
    )
    clean_share = F.round(1 - col("left"), 9).alias("clean_share")
    return survival.select(*per_second.columns, "draining", clean_share)


def compute_balanced_slots(events: DataFrame, max_slots: int) -> DataFrame:
    """Partition each producer's entities into up to `max_slots` id ranges balanced by event count.

    An entity is never split, because a single relay must send all its events to preserve ordering.
    An entity with more than two slots' worth of events gets a dedicated slot, leaving the producer
    with fewer slots overall.
    """
    entity_loads = materialize(
        events.groupBy(*ENTITY_KEY).agg(count("*").alias("load"))
    )
    cumulative_loads = Slices(entity_loads, ["producer"], ["entity_id"]).scan(
        entity_loads, up_to=running_sum("load"), total=key_sum("load")
    )
    # Assign each entity to the slot containing the midpoint of its cumulative load interval.
    slot_index = quotient(
        (2 * col("up_to") - col("load")) * max_slots, 2 * col("total")
    )
    ranges = cumulative_loads.groupBy("producer", slot_index.alias("slot_no")).agg(
        F.min("entity_id").alias("first_entity_id"),
        F.max("entity_id").alias("last_entity_id"),
        count("*").alias("entity_count"),
        F.sum("load").alias("event_count"),
    )
    dense_slot_no = row_number().over(Window.partitionBy("producer").orderBy("slot_no"))
    return ranges.withColumn("slot_no", dense_slot_no)
