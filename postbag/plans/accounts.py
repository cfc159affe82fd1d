"""Plans for the billing accounts table: snapshots, export and change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from postbag.jobs import erasure, publish, replicas
from postbag.operators import changes, history, snapshots, transactions
from postbag.operators.events import get_first_arrivals
from postbag.plans import calendar
from postbag.sources.scratch import new_scratch_path
from postbag.sources.tables import load
from postbag.sources.versions import VersionedTable

KEY = "account_id"
PRODUCER = "billing"
ENTITY = "account"
PII_COLUMNS = ["holder", "notes"]


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change log between the old and new snapshots."""
    return snapshots.diff_snapshots(*_load_snapshots(spark, folder), KEY)


def sync_table(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Sync a replica from the old snapshot to the new one using a persisted change log."""
    store = store or new_scratch_path(spark)
    old, new = _load_snapshots(spark, folder)
    replica_table = VersionedTable(spark, f"{store}/replica")
    replica = replica_table.read() if replica_table.exists() else old
    return replicas.sync_table(replica, new, KEY, f"{store}/replica", f"{store}/log")


def range_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the old and new snapshots using a digest per key range."""
    old, new = (
        snapshots.compute_range_digests(table, KEY)
        for table in _load_snapshots(spark, folder)
    )
    return snapshots.compare_digests(old, new)


def snapshot_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in the export."""
    export = load(spark, folder, "account_export")
    columns = changes.value_columns(export.drop("row_no", "read_lsn"), KEY)
    return snapshots.find_key_violations(export, KEY, columns)


def bootstrap_replica(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write a consistent replica built from the export and the changes since the export started."""
    store = store or new_scratch_path(spark)
    return replicas.bootstrap_replica(
        load(spark, folder, "account_export"),
        load(spark, folder, "account_changes"),
        KEY,
        f"{store}/replica",
        f"{store}/position",
        f"{store}/quarantine",
    )


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full change log to the old snapshot."""
    base, log = _load_base_and_log(spark, folder)
    return changes.apply_changes(base, changes.get_latest_changes(log, KEY), KEY)


def table_as_of(
    spark: SparkSession,
    folder: str,
    timestamps: Sequence[datetime] = calendar.RESTORE_POINTS,
) -> DataFrame:
    """Reconstruct the accounts table as of each timestamp."""
    return changes.table_as_of(*_load_base_and_log(spark, folder), KEY, timestamps)


def undo_changes(
    spark: SparkSession,
    folder: str,
    rollback_time: datetime = calendar.ROLLBACK_TIME,
    snapshot_time: datetime = calendar.NEW_SNAPSHOT_TIME,
) -> DataFrame:
    """Roll back the new snapshot using the change log's before images."""
    snapshot = load(spark, folder, "accounts_new")
    log = load(spark, folder, "account_changes")
    return changes.roll_back_changes(snapshot, log, KEY, rollback_time, snapshot_time)


def compact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the change log to at most one net change per account."""
    return changes.compact_changes(load(spark, folder, "account_changes"), KEY)


def column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail with one entry per changed column."""
    return changes.column_changes(load(spark, folder, "account_changes"), KEY)


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each account with its validity period (SCD Type 2)."""
    return history.build_row_history(*_load_base_and_log(spark, folder), KEY)


def change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that are inconsistent with the previous one, indicating a missing change."""
    return history.find_change_chain_breaks(*_load_base_and_log(spark, folder), KEY)


def replica_drift(
    spark: SparkSession,
    folder: str,
    snapshot_time: datetime = calendar.NEW_SNAPSHOT_TIME,
    store: str | None = None,
) -> DataFrame:
    """Report drift between a replica built from the log and the new snapshot, and write repairs."""
    store = store or new_scratch_path(spark)
    base, log = _load_base_and_log(spark, folder)
    return replicas.reconcile_replica(
        base,
        log.filter(col("committed_at") < lit(snapshot_time)),
        load(spark, folder, "accounts_new"),
        KEY,
        f"{store}/repairs",
    )


def events_with_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each billing event with its account's status and balance as of the event time."""
    base, log = _load_base_and_log(spark, folder)
    base = base.select(KEY, "status", "balance_cents")
    return history.with_state_as_of(
        _load_billing_events(spark, folder), base, log, KEY
    ).select(
        "event_id",
        KEY,
        "occurred_at",
        col("state").isNotNull().alias("account_exists"),
        "state.*",
        "state_lsn",
    )


def dual_write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose row changes and events do not match."""
    log = load(spark, folder, "account_changes")
    return transactions.audit_dual_writes(
        _load_billing_events(spark, folder), log, KEY, ENTITY
    )


def replay_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each day's transactions to groups that can be replayed in parallel."""
    return transactions.assign_replay_groups(
        load(spark, folder, "account_changes"), KEY
    )


def parent_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a load order for the new snapshot that puts every parent before its children."""
    return transactions.compute_load_order(
        load(spark, folder, "accounts_new"), KEY, "parent_id"
    )


def publish_filtered_changes(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Publish the balance and parent of active accounts as an initial snapshot and a change log."""
    store = store or new_scratch_path(spark)
    is_active = col("status") == "active"
    base, log = _load_base_and_log(spark, folder)
    columns = ["balance_cents", "parent_id"]
    snapshot, published_log = publish.publish_table(
        base, log, KEY, is_active, columns, store
    )
    combined = published_log.unionByName(
        snapshot.withColumn("op", lit("R")), allowMissingColumns=True
    )
    return combined.select(KEY, "lsn", "op", "tx_id", "tx_size", *columns)


def erase_deleted_accounts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write six tables with the PII of deleted accounts removed, and return an erasure report."""
    store = store or new_scratch_path(spark)
    has_previous_run = VersionedTable(spark, f"{store}/report").exists()

    def load_current(name: str) -> DataFrame:
        if has_previous_run:
            return VersionedTable(spark, f"{store}/{name}").read()
        return load(spark, folder, name)

    is_billing = col("producer") == PRODUCER
    billing_entity_id, billing_event_id = (
        when(is_billing, col(name)) for name in ("entity_id", "event_id")
    )
    log_pii_columns = [
        f"{prefix}_{name}" for prefix in ("before", "after") for name in PII_COLUMNS
    ]
    target_specs = {
        "accounts_old": (KEY, col(KEY), PII_COLUMNS),
        "accounts_new": (KEY, col(KEY), PII_COLUMNS),
        "account_export": ("row_no", col(KEY), PII_COLUMNS),
        "account_changes": ("lsn", col(KEY), log_pii_columns),
        "event_feed": (
            "feed_offset",
            billing_entity_id,
            ["payload", "headers"],
            billing_event_id,
        ),
        "billing_outbox": (
            "id",
            col("aggregate_id"),
            ["payload", "context"],
            col("id"),
        ),
    }
    targets = {
        name: erasure.ErasureTarget(load_current(name), *spec)
        for name, spec in target_specs.items()
    }
    deleted_accounts = erasure.find_deleted_accounts(
        targets["account_changes"].rows, KEY
    )
    return erasure.erase_accounts(deleted_accounts, targets, store)


def _load_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "accounts_old"), load(spark, folder, "accounts_new")


def _load_base_and_log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "accounts_old"), load(spark, folder, "account_changes")


def _load_billing_events(spark: SparkSession, folder: str) -> DataFrame:
    return get_first_arrivals(load(spark, folder, "event_feed")).filter(
        col("producer") == PRODUCER
    )
