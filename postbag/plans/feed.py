"""Query plans for the feed of captured events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postbag.jobs import ingest, upkeep
from postbag.operators import (
    counters,
    events,
    forecast,
    lineage,
    quality,
    sizing,
    sketches,
)
from postbag.operators.events import get_first_arrivals, header_count
from postbag.plans import calendar
from postbag.schemas import EVENT_COLUMNS, EVENT_KEY, LATEST_COLUMNS
from postbag.sources.scratch import materialize, new_scratch_path
from postbag.sources.tables import load
from postbag.sources.versions import VersionedTable


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, returning the earliest copy of each and the number of copies."""
    deduped = events.dedupe_events(load(spark, data_dir, "event_feed"))
    return deduped.select(*EVENT_COLUMNS, header_count(), "feed_offset", "copies")


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with conflicting duplicates and report which columns differ."""
    return events.find_conflicting_duplicates(load(spark, data_dir, "event_feed"))


def entity_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's sequence number and predecessor within its entity."""
    return events.with_entity_sequence(load(spark, data_dir, "event_feed"))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each entity, excluding deleted entities."""
    latest = events.latest_state(
        get_first_arrivals(load(spark, data_dir, "event_feed"))
    )
    return latest.select(*LATEST_COLUMNS)


def compact_event_log(
    spark: SparkSession,
    data_dir: str,
    recent_from: datetime = calendar.RECENT_FROM,
    store: str | None = None,
) -> DataFrame:
    """Write a compacted log, dropping old superseded events and expired tombstones."""
    store = store or new_scratch_path(spark)
    feed = load(spark, data_dir, "event_feed")
    compacted = upkeep.compact_log(feed, recent_from, f"{store}/log")
    return compacted.select(*EVENT_COLUMNS, "kept_as")


def validate_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write valid events, quarantine invalid ones, and return each event's check results."""
    store = store or new_scratch_path(spark)
    valid, invalid = ingest.validate_and_store_events(
        get_first_arrivals(load(spark, data_dir, "event_feed")),
        load(spark, data_dir, "header_opt_in"),
        f"{store}/clean",
        f"{store}/quarantine",
    )
    flags = {**dict.fromkeys(quality.CHECKS, lit(False)), "is_valid": lit(True)}
    return (
        valid.withColumns(flags)
        .unionByName(invalid)
        .select("producer", "event_id", *flags)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload fields per event type and when they were added, removed or changed type."""
    return quality.payload_schema_drift(
        get_first_arrivals(load(spark, data_dir, "event_feed"))
    )


def unpack_invoices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write invoice events as typed invoice and line item tables, and return their join."""
    feed = load(spark, data_dir, "event_feed")
    invoices, lines = ingest.store_invoices(feed, store or new_scratch_path(spark))
    detail_columns = [
        "entity_id",
        "event_type",
        "occurred_at",
        "amount_cents",
        "sku",
        "qty",
    ]
    joined = invoices.join(lines, EVENT_KEY, "left").fillna({"line_no": 0})
    return joined.select("producer", "event_id", "line_no", *detail_columns)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each producer's id sequence and count the delivered events in each gap."""
    feed = load(spark, data_dir, "event_feed")
    return counters.find_id_gaps(feed, load(spark, data_dir, "delivery_ledger"))


def high_water_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that a reader polling with an id high-water mark would have skipped."""
    feed = load(spark, data_dir, "event_feed")
    return counters.find_high_water_misses(
        feed, load(spark, data_dir, "delivery_ledger")
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace across producers, including its undelivered event count."""
    deduped = get_first_arrivals(load(spark, data_dir, "event_feed"))
    return lineage.trace_summary(deduped, load(spark, data_dir, "delivery_ledger"))


def trace_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report causal links between event types and where trace propagation breaks."""
    return lineage.trace_propagation(
        get_first_arrivals(load(spark, data_dir, "event_feed"))
    )


def causation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each event's causation chain."""
    return lineage.find_causation_roots(
        get_first_arrivals(load(spark, data_dir, "event_feed"))
    )


def approx_active_entities(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write daily sketches per producer and estimate daily, weekly and cumulative entity counts."""
    store = store or new_scratch_path(spark)
    daily_sketches = sketches.build_daily_entity_sketches(
        load(spark, data_dir, "event_feed")
    )
    stored_sketches = VersionedTable(spark, f"{store}/sketches").replace(daily_sketches)
    return sketches.estimate_active_entities(stored_sketches)


def hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot entities, which account for at least 1 in 500 rows."""
    return sketches.find_hot_entities(load(spark, data_dir, "event_feed"))


def dedupe_window_sizing(
    spark: SparkSession,
    data_dir: str,
    windows_s: Sequence[int] = (60, 600, 3600, 86_400, 604_800),
) -> DataFrame:
    """Compute upper bounds on missed duplicates and dropped late events per dedupe window."""
    return sizing.evaluate_dedupe_windows(
        load(spark, data_dir, "event_feed"), windows_s
    )


def balance_relay_slots(
    spark: SparkSession, data_dir: str, slots: int = 16
) -> DataFrame:
    """Compute entity ranges that roughly balance event counts across each producer's relays."""
    return sizing.compute_balanced_slots(
        get_first_arrivals(load(spark, data_dir, "event_feed")), slots
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = calendar.TRAINING_CUTOFF,
    half_life_weeks: int = 8,
) -> DataFrame:
    """Forecast each producer's hourly volume for one week and join it with the actuals."""
    volumes = materialize(forecast.hourly_volume(load(spark, data_dir, "event_feed")))
    return (
        forecast.forecast_week(volumes, start, half_life_weeks)
        .join(
            volumes.withColumnRenamed("volume", "actual"),
            ["producer", "hour_start"],
            "left",
        )
        .fillna({"actual": 0})
    )
