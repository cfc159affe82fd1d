"""Maintain event logs and delivery ledgers, and stage events for redelivery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, desc, lit

from postbag import schemas
from postbag.operators import causes, delivery, events, headers
from postbag.operators.picks import first_per_key
from postbag.schemas import EVENT_KEY
from postbag.sources.ledger import block_writer
from postbag.sources.scratch import Scratch
from postbag.sources.versions import VersionedTable

COMPACT_LEDGER_SCHEMA = (
    f"{schemas.DELIVERY_LEDGER}, source_rows bigint, id_block bigint"
)


def rewrite_ledger(ledger_df: DataFrame, path: str) -> DataFrame:
    """Compact a ledger to one row per event, write it partitioned by `id_block`, and return it.

    The new version is committed only after it is read back and verified to contain exactly the
    original events, because a missing event would be redelivered.
    """
    table = VersionedTable(ledger_df.sparkSession, path, COMPACT_LEDGER_SCHEMA)
    return table.replace(
        block_writer(delivery.compact_ledger(ledger_df), "event_id"),
        check=lambda written_df: require_same_events(ledger_df, written_df),
    )


def require_same_events(old_df: DataFrame, new_df: DataFrame) -> None:
    """Raise `ValueError` unless the new ledger has exactly the old ledger's events, once each."""
    is_new = col("is_new")
    mismatch = (
        old_df.select(*EVENT_KEY, lit(False).alias("is_new"))
        .union(new_df.select(*EVENT_KEY, lit(True)))
        .groupBy(*EVENT_KEY)
        .agg(((count_if(is_new) != 1) | bool_and(is_new)).alias("wrong"))
        .filter("wrong")
        .orderBy(*EVENT_KEY)
        .first()
    )
    if mismatch:
        raise ValueError(
            f"the ledgers disagree on event {mismatch.producer}:{mismatch.event_id}"
        )


def compact_log(feed_df: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Write the feed's full event records, dropping those superseded before `cutoff`."""
    compacted_df = events.compact_event_log(feed_df, cutoff)
    return VersionedTable(feed_df.sparkSession, path).replace(compacted_df)


def rewrite_headers(
    feed_df: DataFrame, opt_in_df: DataFrame, contexts_df: DataFrame, path: str
) -> DataFrame:
    """Write the feed's events with their headers updated to match the opt-in list."""
    updated_df = headers.reapply_opt_in(
        events.get_first_arrivals(feed_df), opt_in_df, contexts_df
    )
    return VersionedTable(feed_df.sparkSession, path).replace(updated_df)


def queue_retries(
    failures_df: DataFrame,
    ledger_df: DataFrame,
    retries_path: str,
    dead_letters_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Write the retry and dead-letter tables, and return both.

    Each run overwrites both tables, so events are never duplicated and are removed once delivered.
    """
    spark = failures_df.sparkSession
    should_retry = col("decision") == "retry"
    with Scratch(spark) as scratch:
        decisions_df = scratch.keep(delivery.retry_decisions(failures_df, ledger_df))
        dead_letters_df = VersionedTable(spark, dead_letters_path).replace(
            decisions_df.filter(~should_retry)
        )
        return (
            VersionedTable(spark, retries_path).replace(
                decisions_df.filter(should_retry)
            ),
            dead_letters_df,
        )


def stage_redrive(
    feed_df: DataFrame, failures_df: DataFrame, ledger_df: DataFrame, path: str
) -> DataFrame:
    """Write and return each full dead-letter event with the `cause` of its latest failure.

    Files are sorted by cause, entity and ID, so once a fault is fixed its events can be read and
    resent in one batch. Dead letters missing from the feed are retained with null content.
    """
    decisions_df = delivery.retry_decisions(failures_df, ledger_df)
    dead_letters_df = decisions_df.filter(col("decision") == "dead_letter")
    latest_first = [desc("failed_at"), desc("failure_id")]
    latest_failures_df = first_per_key(
        causes.cluster_failures_by_cause(failures_df), EVENT_KEY, latest_first
    )
    staged_df = (
        dead_letters_df.select(*EVENT_KEY, "failures")
        .join(latest_failures_df.select(*EVENT_KEY, "cause_id", "cause"), EVENT_KEY)
        .join(events.get_first_arrivals(feed_df), EVENT_KEY, "left")
        .orderBy("cause_id", "producer", "entity_id", "event_id")
    )
    return VersionedTable(feed_df.sparkSession, path).replace(staged_df)


def stage_replay(
    feed_df: DataFrame,
    ledger_df: DataFrame,
    outage_start: datetime,
    outage_end: datetime,
    path: str,
) -> DataFrame:
    """Write and return the events to replay after an outage. The ledger is not modified.

    When files are read in name order, each entity's events are contiguous and sorted. An entity
    with many events may span consecutive files.
    """
    sort_columns = ["producer", "entity_id", "event_id"]
    replay_df = delivery.events_to_replay(feed_df, ledger_df, outage_start, outage_end)
    return VersionedTable(feed_df.sparkSession, path).replace(
        replay_df.orderBy(*sort_columns)
    )
