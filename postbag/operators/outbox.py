"""Combine the outbox tables of multiple producers into a single log of event envelopes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nullif, when

from postbag.functions.compare import any_distinct_from, join_flagged_names
from postbag.operators.events import get_first_arrivals
from postbag.operators.headers import headers_from_context, mark_opted_in
from postbag.schemas import EVENT_COLUMNS, EVENT_KEY

_EVENT_COLUMN_MAPPING = {
    "id": "event_id",
    "aggregate_id": "entity_id",
    "created_at": "occurred_at",
}


def union_outboxes(outboxes: Mapping[str, DataFrame]) -> DataFrame:
    """Union all outboxes, tagging each row with its `producer`. Supports batch and streaming.

    Columns are matched by name, and missing columns are filled with null.
    """
    tagged_outboxes = (
        df.select(lit(producer).alias("producer"), "*")
        for producer, df in outboxes.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_outboxes
    )


def outbox_events(
    outboxes: Mapping[str, DataFrame],
    column_mapping: Mapping[str, str] = _EVENT_COLUMN_MAPPING,
) -> DataFrame:
    """Union the outboxes and rename their columns to the event schema using `column_mapping`."""
    return union_outboxes(outboxes).withColumnsRenamed(dict(column_mapping))


def rejection_reason() -> Column:
    """Return the reason an outbox event cannot be published, or null if it is valid."""
    reasons = join_flagged_names(
        {
            "missing_entity": col("entity_id").isNull(),
            "missing_type": col("event_type").isNull(),
        }
    )
    return nullif(reasons, lit(""))


def build_envelope(
    df: DataFrame, opt_in: DataFrame, headers: Column | None = None
) -> DataFrame:
    """Project rows to the envelope schema, with headers only for opted-in event types.

    By default, headers are parsed from the JSON `context` column, if present. Rows that have not
    opted in get null rather than an empty map, and their context is never parsed.
    """
    if headers is None:
        context = (
            col("context") if "context" in df.columns else lit(None).cast("string")
        )
        headers = headers_from_context(context)
    return mark_opted_in(df, opt_in).select(
        *EVENT_COLUMNS, when(col("opted_in"), headers).alias("headers")
    )


def audit_capture(outboxes: Mapping[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Reconcile the outboxes against the feed and return missing or mismatched rows.

    `problem` is 'differs' if the event was captured with different content, 'missed' if it is
    absent although capture has passed its ID, and 'waiting' if capture has not reached it yet.
    """
    feed = feed.filter(col("producer").isin(*outboxes))
    column_mapping = {
        name: f"captured_{name}" for name in EVENT_COLUMNS if name not in EVENT_KEY
    }
    captured = (
        get_first_arrivals(feed)
        .select(*EVENT_COLUMNS, "feed_offset")
        .withColumnsRenamed(column_mapping)
    )
    # Safe to broadcast: at most one row per outbox.
    high_watermarks = broadcast(
        feed.groupBy("producer").agg(F.max("event_id").alias("reached_id"))
    )
    problem = (
        when(
            col("feed_offset").isNotNull(),
            when(any_distinct_from(column_mapping.items()), "differs"),
        )
        .when(col("reached_id") > col("event_id"), "missed")
        .otherwise("waiting")
    )
    return (
        outbox_events(outboxes)
        .join(captured, EVENT_KEY, "left")
        .join(high_watermarks, "producer", "left")
        .select(
            "producer",
            "event_id",
            col("occurred_at").alias("created_at"),
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )
