"""Query plans for the producers' outbox tables and the header opt-in list."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postbag.jobs import publish, upkeep
from postbag.operators import headers, outbox
from postbag.operators.delivery import with_first_delivery
from postbag.operators.events import header, header_count
from postbag.plans import calendar
from postbag.schemas import EVENT_COLUMNS
from postbag.sources.scratch import new_scratch_path
from postbag.sources.tables import load, load_outboxes


def merge_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all outboxes into one log, tagging each row with its producer."""
    return outbox.union_outboxes(load_outboxes(spark, data_dir))


def build_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event envelope for each outbox row, with opt-in headers formatted as text."""
    events = outbox.outbox_events(load_outboxes(spark, data_dir))
    envelopes = outbox.build_envelope(events, load(spark, data_dir, "header_opt_in"))
    return envelopes.select(*EVENT_COLUMNS, headers.format_headers())


def publish_outboxes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the valid outbox rows that earlier relays did not deliver, and return them."""
    store = store or new_scratch_path(spark)
    appended = publish.publish_outboxes(
        load_outboxes(spark, data_dir),
        load(spark, data_dir, "header_opt_in"),
        f"{store}/ledger",
        f"{store}/quarantine",
        delivered=load(spark, data_dir, "delivery_ledger"),
    )
    return appended.select(*EVENT_COLUMNS, header_count(), header("trace_id"))


def purge_delivered(
    spark: SparkSession,
    data_dir: str,
    before: datetime = calendar.PURGE_BEFORE,
    store: str | None = None,
) -> DataFrame:
    """Archive outbox rows delivered before a cutoff and report where each row is now stored."""
    store = store or new_scratch_path(spark)
    outboxes = load_outboxes(spark, data_dir)
    ledger = load(spark, data_dir, "delivery_ledger").filter(
        col("producer").isin(*outboxes)
    )
    retained, archived = {}, {}
    for name, df in outboxes.items():
        paths = f"{store}/outbox/{name}", f"{store}/archive/{name}"
        retained[name], archived[name] = publish.purge_delivered(
            name, df, ledger, before, *paths
        )

    columns = ["producer", col("id").alias("event_id"), "created_at"]
    archive_df = outbox.union_outboxes(archived).select(*columns, "first_delivered_at")
    outbox_df = with_first_delivery(
        outbox.union_outboxes(retained).select(*columns), ledger
    )
    outbox_df = outbox_df.withColumnRenamed("delivered_at", "first_delivered_at")
    return archive_df.withColumn("stored_in", lit("archive")).unionByName(
        outbox_df.withColumn("stored_in", lit("outbox"))
    )


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbox rows that were missed, are not yet captured, or differ from the feed."""
    return outbox.audit_capture(
        load_outboxes(spark, data_dir), load(spark, data_dir, "event_feed")
    )


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit event headers against the opt-in list, per producer and event type."""
    feed = load(spark, data_dir, "event_feed")
    return headers.audit_headers(feed, load(spark, data_dir, "header_opt_in"))


def header_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each header's overhead in bytes per producer and event type."""
    return headers.header_costs(load(spark, data_dir, "event_feed"))


def reapply_opt_in(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Strip or backfill stored headers to match the opt-in list, and report the fix per event."""
    store = store or new_scratch_path(spark)
    rewritten = upkeep.rewrite_headers(
        load(spark, data_dir, "event_feed"),
        load(spark, data_dir, "header_opt_in"),
        outbox.outbox_events({"billing": load(spark, data_dir, "billing_outbox")}),
        f"{store}/events",
    )
    return rewritten.select(
        "producer", "event_id", "header_fix", header_count(), header("trace_id")
    )
