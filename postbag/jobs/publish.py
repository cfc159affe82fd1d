"""Publish outbox rows and row changes to ledgers, and archive delivered rows."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from postbag import schemas
from postbag.operators.changes import visible_changes
from postbag.operators.delivery import pending_events
from postbag.operators.outbox import build_envelope, outbox_events, rejection_reason
from postbag.operators.picks import first_per_key
from postbag.operators.slices import Slices, key_sum, drop_slice_column
from postbag.schemas import EVENT_KEY
from postbag.sources.ledger import LSN_BLOCK_SIZE, Ledger
from postbag.sources.scratch import Scratch
from postbag.sources.versions import VersionedTable


def envelope_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return the envelope ledger. `publication` identifies the call that appended each row."""
    return Ledger(spark, path, f"{schemas.ENVELOPE}, publication string", EVENT_KEY)


def publish_outboxes(
    outboxes: Mapping[str, DataFrame],
    opt_in_df: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Append an envelope for each outbox row not yet in the ledger, and return the new envelopes.

    Rows missing an entity or type are quarantined instead, once each and with a `reason`.
    `delivered` lists events that were sent before this ledger was created.
    """
    events_df = outbox_events(outboxes)
    if delivered is not None:
        delivered = delivered.filter(col("producer").isin(*outboxes))
    publication_id = publish_rows(
        events_df, opt_in_df, ledger_path, quarantine_path, delivered
    )
    ledger_df = envelope_ledger(events_df.sparkSession, ledger_path).read()
    return ledger_df.filter(col("publication") == publication_id).drop("publication")


def publish_rows(
    events_df: DataFrame,
    opt_in_df: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    delivered: DataFrame | None = None,
) -> str:
    """Publish already merged outbox rows, which may have duplicates. Return the `publication` ID."""
    spark = events_df.sparkSession
    publication_id = uuid.uuid4().hex
    events_df = events_df.withColumn("reason", rejection_reason())

    invalid_df = events_df.filter(col("reason").isNotNull())
    quarantine = Ledger(spark, quarantine_path, invalid_df.schema, EVENT_KEY)
    quarantine.append_new(
        first_per_key(invalid_df, EVENT_KEY, ["occurred_at"]), source=invalid_df
    )

    valid_df = first_per_key(
        events_df.filter(col("reason").isNull()), EVENT_KEY, ["occurred_at"]
    )
    if delivered is not None:
        valid_df = pending_events(valid_df, delivered)
    envelopes_df = build_envelope(valid_df, opt_in_df).withColumn(
        "publication", lit(publication_id)
    )
    envelope_ledger(spark, ledger_path).append_new(envelopes_df, source=events_df)
    return publication_id


def publish_table(
    base_df: DataFrame,
    change_log_df: DataFrame,
    key: str,
    row_filter: Column,
    columns: Sequence[str],
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Publish selected rows and columns as an initial snapshot (`copy`) and `changes`; return both.

    `row_filter` may reference any column of the table, published or not. A change's `tx_size` counts
    the changes published so far for its transaction. Reruns append only new changes.
    """
    spark = base_df.sparkSession
    snapshot_df = base_df.filter(row_filter).select(key, *columns)
    snapshot_table = VersionedTable(spark, f"{path}/copy")
    if not snapshot_table.exists():
        snapshot_table.replace(snapshot_df)
    with Scratch(spark) as scratch:
        visible_df = scratch.keep(
            visible_changes(change_log_df, key, row_filter, columns)
        )
        changes_df = drop_slice_column(
            Slices(visible_df, ["tx_id"], ["lsn"]).scan(
                visible_df, tx_size=key_sum(lit(1))
            )
        )
        change_ledger = Ledger(
            spark, f"{path}/changes", changes_df.schema, ["lsn"], LSN_BLOCK_SIZE
        )
        change_ledger.append_new(changes_df, source=visible_df)
    return snapshot_table.read(), change_ledger.read()


def purge_delivered(
    producer: str,
    outbox_df: DataFrame,
    deliveries_df: DataFrame,
    delivered_before: datetime,
    outbox_path: str,
    archive_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Archive a producer's rows delivered before the cutoff. Return the new outbox and the archive.

    The archive is written first and idempotently, so an interruption between the two writes loses
    no data and the next run completes the move. Undelivered rows are retained regardless of age.
    Previously archived rows never return to the outbox, even if the cutoff changes.
    """
    spark = outbox_df.sparkSession
    first_deliveries_df = (
        deliveries_df.filter(col("producer") == producer)
        .groupBy(col("event_id").alias("id"))
        .agg(F.min("delivered_at").alias("first_delivered_at"))
    )
    is_expired = coalesce(col("first_delivered_at") < lit(delivered_before), lit(False))
    with Scratch(spark) as scratch:
        joined_df = scratch.keep(outbox_df.join(first_deliveries_df, "id", "left"))
        archive = Ledger(spark, archive_path, joined_df.schema, ["id"])
        archived_ids_df = archive.near(outbox_df).select("id")
        archive.append_new(joined_df.filter(is_expired))
        retained_df = (
            joined_df.filter(~is_expired)
            .join(archived_ids_df, "id", "left_anti")
            .select(*outbox_df.columns)
        )
        return VersionedTable(spark, outbox_path).replace(retained_df), archive.read()
