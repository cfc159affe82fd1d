"""Reconcile events with the delivery ledger to find pending events and delivery problems."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from postbag.functions import utc
from postbag.operators.events import entity_slices, get_first_arrivals
from postbag.operators.slices import min_after, running_count, sum_after
from postbag.schemas import ENTITY_KEY, EVENT_KEY
from postbag.sources.scratch import materialize


def event_keys(rows: DataFrame) -> DataFrame:
    """Return the distinct event keys in a feed or ledger."""
    return rows.select(*EVENT_KEY).distinct()


def with_first_delivery(
    events: DataFrame, ledger: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each event's earliest `delivered_at`. With `how="inner"`, drop undelivered events."""
    first_deliveries = ledger.groupBy(*EVENT_KEY).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return events.join(first_deliveries, EVENT_KEY, how)


def pending_events(
    events: DataFrame, ledger: DataFrame, keys: Sequence[str] = tuple(EVENT_KEY)
) -> DataFrame:
    """Return the events that are not in the ledger.

    Ids become visible in commit order rather than numeric order, so filtering for ids above the
    last delivered id would permanently skip some events.
    """
    delivered_keys = ledger.select(*keys).distinct()
    return events.join(delivered_keys, list(keys), "left_anti").select(*events.columns)


def next_deliverable_events(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each entity's first pending event, which must be delivered next to preserve order.

    `waiting_behind` counts the entity's other pending events, and `delivered_ahead` counts its
    later events that were already delivered.
    """
    is_delivered = col("delivered_at").isNotNull()
    events = get_first_arrivals(feed).select(
        *EVENT_KEY, "entity_id", "event_type", "occurred_at"
    )
    with_counts = entity_slices(feed).scan(
        with_first_delivery(events, ledger), ahead=sum_after(is_delivered.cast("int"))
    )
    return (
        with_counts.filter(~is_delivered)
        .groupBy(*ENTITY_KEY)
        .agg(
            F.min(struct("event_id", "event_type", "occurred_at")).alias("head"),
            (count("*") - 1).alias("waiting_behind"),
            coalesce(F.max("ahead"), lit(0)).alias("delivered_ahead"),
        )
        .select("producer", "entity_id", "head.*", "waiting_behind", "delivered_ahead")
    )


def find_order_violations(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return events first delivered after a later event of the same entity.

    `overtaken_by` and `overtaken_at` identify the earliest delivery among those later events.
    """
    events = get_first_arrivals(feed).select(*EVENT_KEY, "entity_id")
    delivery = struct(
        col("delivered_at").alias("overtaken_at"), col("event_id").alias("overtaken_by")
    )
    return (
        entity_slices(feed)
        .scan(with_first_delivery(events, ledger, "inner"), later=min_after(delivery))
        .filter(col("later.overtaken_at") < col("delivered_at"))
        .select(
            "producer",
            "event_id",
            "entity_id",
            "delivered_at",
            "later.overtaken_by",
            "later.overtaken_at",
        )
    )


def audit_ledger(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the events that violate exactly-once delivery.

    `problem` is 'undelivered', 'repeated', or 'unknown' for deliveries of events missing from the
    feed. Identical ledger rows count as one delivery.
    """
    delivery_stats = (
        ledger.select(*EVENT_KEY, "run_id", "delivered_at")
        .distinct()
        .groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("run_id").alias("run_count"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    metric_columns = [name for name in delivery_stats.columns if name not in EVENT_KEY]
    problem = (
        when(col("in_feed").isNull(), "unknown")
        .when(col("deliveries") == 0, "undelivered")
        .when(col("deliveries") > 1, "repeated")
    )
    return (
        event_keys(feed)
        .withColumn("in_feed", lit(True))
        .join(delivery_stats, EVENT_KEY, "full")
        .fillna(0, ["deliveries", "run_count"])
        .select("producer", "event_id", problem.alias("problem"), *metric_columns)
        .filter(col("problem").isNotNull())
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Keep each event's earliest delivery, with its original row count as `source_rows`.

    Ties on `delivered_at` are broken by the lowest `run_id`, nulls last.
    """
    earliest = F.min(struct("delivered_at", isnull("run_id"), "run_id"))
    return ledger.groupBy(*EVENT_KEY).agg(
        earliest["delivered_at"].alias("delivered_at"),
        earliest["run_id"].alias("run_id"),
        count("*").alias("source_rows"),
    )


def retry_decisions(
    failures: DataFrame,
    ledger: DataFrame,
    max_failures: int = 5,
    initial_backoff_us: int = 30 * utc.SECOND_US,
) -> DataFrame:
    """Assign each failed, undelivered event a `decision` of 'retry' or 'dead_letter'.

    `next_try_at` is the last failure time plus an exponential backoff that doubles per failure.
    """
    last_failure = F.max(struct("failed_at", "failure_id", "status_code"))
    failure_stats = failures.groupBy(*EVENT_KEY).agg(
        count_distinct("failure_id").alias("failures"),
        last_failure["failed_at"].alias("last_failed_at"),
        last_failure["status_code"].alias("last_status_code"),
    )
    should_retry = col("failures") < max_failures
    backoff_us = (initial_backoff_us * F.pow(2.0, col("failures") - 1)).cast("bigint")
    return pending_events(failure_stats, ledger).select(
        "producer",
        "event_id",
        "failures",
        "last_failed_at",
        "last_status_code",
        when(should_retry, "retry").otherwise("dead_letter").alias("decision"),
        when(should_retry, utc.add_micros("last_failed_at", backoff_us)).alias(
            "next_try_at"
        ),
    )


def events_to_replay(
    feed: DataFrame, ledger: DataFrame, outage_start: datetime, outage_end: datetime
) -> DataFrame:
    """Return the events to replay to a consumer that lost the deliveries made during an outage.

    Replaying only the lost events would leave entities in a stale state, so each affected entity's
    later delivered events are included. `was_lost` flags the lost events and `replay_seq` gives
    the replay order.
    """
    delivered_at = col("delivered_at")
    events = get_first_arrivals(feed)
    was_lost = (delivered_at >= lit(outage_start)) & (delivered_at < lit(outage_end))
    # Filter and number on ids only, then join the event content back at the end.
    delivered = materialize(
        with_first_delivery(events, ledger, "inner").select(
            *EVENT_KEY, "entity_id", was_lost.alias("was_lost")
        )
    )
    start_ids = (
        delivered.filter("was_lost")
        .groupBy(*ENTITY_KEY)
        .agg(F.min("event_id").alias("start"))
    )
    slices = entity_slices(delivered)
    affected = slices.join(delivered, start_ids).filter(col("event_id") >= col("start"))
    sequenced = slices.scan(affected.drop("start"), replay_seq=running_count())
    return events.join(
        sequenced.select(*EVENT_KEY, "was_lost", "replay_seq"), EVENT_KEY
    )
