"""Track event lineage across producers using the `trace_id` and `cause` headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from postbag.functions.names import qualify_id, split_qualified_id
from postbag.operators.delivery import event_keys
from postbag.operators.events import header
from postbag.operators.graphs import find_roots
from postbag.operators.slices import sliced_join
from postbag.schemas import EVENT_KEY
from postbag.sources.scratch import materialize


def trace_summary(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each trace's time range and its event, producer, entity and undelivered counts."""
    delivered_keys = event_keys(ledger).withColumn("delivered", lit(True))
    traced_events = (
        events.withColumn("trace_id", header("trace_id"))
        .filter(col("trace_id") != "")
        .join(delivered_keys, EVENT_KEY, "left")
    )
    # Pre-aggregate by entity to avoid the row expansion that two distinct counts would require.
    entity_stats = traced_events.groupBy("trace_id", "producer", "entity_id").agg(
        count("*").alias("events"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
        count_if(col("delivered").isNull()).alias("pending"),
    )
    return entity_stats.groupBy("trace_id").agg(
        F.sum("events").alias("event_count"),
        count_distinct("producer").alias("producer_count"),
        count("*").alias("entity_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("pending").alias("pending_count"),
    )


def trace_propagation(events: DataFrame) -> DataFrame:
    """Summarize trace ID propagation for each pair of cause and effect event types.

    Each event with a cause is counted once: its trace ID was kept, changed or lost, or its cause
    had none to propagate. Lost traces point to event types that should opt in to headers. The
    cause's producer and type are null if the `cause` header matches no event.
    """
    trace_id = col("trace")
    cause_trace_id = col("cause_trace")
    event_traces = materialize(
        events.select(
            *EVENT_KEY,
            "event_type",
            header("cause"),
            nullif(header("trace_id"), lit("")).alias("trace"),
        )
    )
    causes = event_traces.select(
        qualify_id("producer", "event_id"), "producer", "event_type", trace_id
    ).toDF("cause", "cause_producer", "cause_type", "cause_trace")
    causal_edges = sliced_join(
        event_traces.dropna(subset="cause"), causes, ["cause"], "event_id", how="left"
    )
    return causal_edges.groupBy(
        "cause_producer", "cause_type", "producer", "event_type"
    ).agg(
        count("*").alias("event_count"),
        count_if(trace_id == cause_trace_id).alias("trace_kept"),
        count_if(trace_id != cause_trace_id).alias("trace_changed"),
        count_if(trace_id.isNull() & cause_trace_id.isNotNull()).alias("trace_lost"),
        count_if(cause_trace_id.isNull()).alias("cause_untraced"),
    )


def find_causation_roots(events: DataFrame) -> DataFrame:
    """Find each event's root event by following `cause` headers (`producer:event_id`).

    The outcome is 'rooted' if the root has no cause, 'broken' if its cause matches no event, and
    'cycle' if the chain reaches a cycle.
    """
    qualified_id = qualify_id("producer", "event_id")
    roots = find_roots(
        events.select(qualified_id.alias("node"), header("cause").alias("parent"))
    )
    outcome = (
        when(col("top").isNull(), "cycle")
        .when(col("missing_parent").isNull(), "rooted")
        .otherwise("broken")
    )
    return roots.select(
        *split_qualified_id("node", "producer", "event_id"),
        outcome.alias("outcome"),
        *split_qualified_id("top", "root_producer", "root_event_id"),
        "depth",
    )
