"""Query plans for the delivery ledger, send failures and relay runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postbag.jobs import upkeep
from postbag.operators import causes, delivery, latency, risk, runs, sizing, sketches
from postbag.operators.events import get_first_arrivals
from postbag.plans import calendar
from postbag.schemas import EVENT_COLUMNS, EVENT_KEY
from postbag.sources.scratch import materialize, new_scratch_path
from postbag.sources.tables import load
from postbag.sources.versions import VersionedTable


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have not been delivered."""
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    return delivery.pending_events(get_first_arrivals(feed), ledger).select(
        *EVENT_COLUMNS
    )


def next_deliverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's next deliverable event and the number of events queued behind it."""
    return delivery.next_deliverable_events(*_load_feed_and_ledger(spark, data_dir))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered after a later event of the same entity."""
    return delivery.find_order_violations(*_load_feed_and_ledger(spark, data_dir))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were not delivered exactly once."""
    return delivery.audit_ledger(*_load_feed_and_ledger(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery lag percentiles per producer and day."""
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    return latency.delivery_lag(get_first_arrivals(feed), ledger)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery lag percentiles per producer and event type."""
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    return latency.approx_lag_quantiles(get_first_arrivals(feed), ledger)


def backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog for each producer."""
    return latency.backlog_by_hour(*_load_feed_and_ledger(spark, data_dir))


def compact_ledger(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact the ledger to one row per event and write it partitioned by id range."""
    store = store or new_scratch_path(spark)
    ledger = load(spark, data_dir, "delivery_ledger")
    return upkeep.rewrite_ledger(ledger, f"{store}/ledger").select(
        "producer", "event_id", "id_block", "delivered_at", "run_id", "source_rows"
    )


def delivered_prefilter(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the ledger and probe it for events that are definitely new."""
    store = store or new_scratch_path(spark)
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    bloom_table = VersionedTable(spark, f"{store}/prefilter")
    return sketches.probe_bloom_filter(
        feed, bloom_table.replace(sketches.build_bloom_filter(ledger))
    )


def replay_events(
    spark: SparkSession,
    data_dir: str,
    outage_start: datetime = calendar.OUTAGE_START,
    outage_end: datetime = calendar.OUTAGE_END,
    store: str | None = None,
) -> DataFrame:
    """Stage a replay of events lost in a consumer outage, then those entities' later events."""
    store = store or new_scratch_path(spark)
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    replay = upkeep.stage_replay(
        feed, ledger, outage_start, outage_end, f"{store}/replay"
    )
    return replay.select(*EVENT_COLUMNS, "was_lost", "replay_seq")


def retry_queue(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write failed events to the retry or dead-letter queue and return the union of both."""
    store = store or new_scratch_path(spark)
    retries, dead_letters = upkeep.queue_retries(
        load(spark, data_dir, "send_failures"),
        load(spark, data_dir, "delivery_ledger"),
        f"{store}/retries",
        f"{store}/dead_letters",
    )
    return retries.union(dead_letters)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster send failures by cause so they can be handled in bulk."""
    return causes.cluster_failures_by_cause(load(spark, data_dir, "send_failures"))


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage dead-lettered events by failure cause for a bulk redrive."""
    store = store or new_scratch_path(spark)
    feed, ledger = _load_feed_and_ledger(spark, data_dir)
    failures = load(spark, data_dir, "send_failures")
    staged = upkeep.stage_redrive(feed, failures, ledger, f"{store}/redrive")
    return staged.select(*EVENT_COLUMNS, "failures", "cause_id", "cause")


def failure_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = calendar.TRAINING_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Train and save a failure risk model on data before `cutoff`, then score later events."""
    store = store or new_scratch_path(spark)
    events = get_first_arrivals(risk.with_features(load(spark, data_dir, "event_feed")))
    events = materialize(events.select(*EVENT_KEY, "received_at", *risk.FEATURES))
    failures = load(spark, data_dir, "send_failures")
    before_cutoff = col("received_at") < lit(cutoff)
    known_failures = failures.filter(col("failed_at") < lit(cutoff))
    model = risk.train(
        risk.with_failure_label(events.filter(before_cutoff), known_failures)
    )
    risk.save(model, f"{store}/models")
    scored = risk.score(
        risk.with_failure_label(events.filter(~before_cutoff), failures), model
    )
    return scored.select("producer", "event_id", "risk", "failed")


def shutdown_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each relay run ended and how many of its events were redelivered."""
    ledger = load(spark, data_dir, "delivery_ledger")
    return runs.audit_shutdowns(load(spark, data_dir, "relay_runs"), ledger)


def grace_period_sizing(
    spark: SparkSession, data_dir: str, now: datetime = calendar.RUNS_SNAPSHOT_TIME
) -> DataFrame:
    """Compute the fraction of relays that stop cleanly within each grace period, in seconds."""
    return sizing.evaluate_grace_periods(load(spark, data_dir, "relay_runs"), now)


def writer_coverage(
    spark: SparkSession, data_dir: str, now: datetime = calendar.RUNS_SNAPSHOT_TIME
) -> DataFrame:
    """Find intervals in which a slot had no relay or had overlapping relays."""
    return runs.find_coverage_violations(load(spark, data_dir, "relay_runs"), now)


def _load_feed_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "event_feed"), load(spark, data_dir, "delivery_ledger")
