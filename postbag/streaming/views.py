"""Materialized views over streams with late, duplicate and out-of-order rows.

Batches are merged by log position rather than arrival order, and deletes are kept as tombstones.
Merges are therefore idempotent: replaying a batch or losing the checkpoint gives the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit, when
from pyspark.sql.types import StructType

from postbag import schemas
from postbag.operators.changes import row_image, filter_row_changes, value_columns
from postbag.operators.events import is_tombstone
from postbag.operators.history import base_states, with_state_after_change
from postbag.operators.picks import first_per_key
from postbag.operators.slices import Slices, lead_struct, lookup_join, running_sum
from postbag.schemas import ENTITY_KEY, EVENT_COLUMNS
from postbag.sources.scratch import Scratch
from postbag.sources.tables import empty_dataframe
from postbag.sources.versions import MergedTable
from postbag.streaming.runner import Run, read_stream, run_batches


def read_change_stream(
    base: DataFrame, key: str, source_dir: str, run_config: Run
) -> DataFrame:
    """Read the change files in `source_dir` as a stream, deriving the schema from `base`."""
    schema = StructType.fromDDL("lsn bigint, committed_at timestamp, op string")
    for field in base.schema:
        schema.add(
            field.name if field.name == key else f"after_{field.name}", field.dataType
        )
    return filter_row_changes(
        read_stream(base.sparkSession, source_dir, schema, run_config)
    )


class Replica:
    """A table replica maintained from the source table's change log.

    Each stored row records the `last_lsn` it reflects, whether it is `deleted` and whether it came
    `from_log`. A snapshot row takes precedence over a change with the same LSN.
    """

    _BOOKKEEPING = ["last_lsn", "deleted", "from_log"]

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        latest_first = [desc_nulls_last("last_lsn"), "from_log"]
        self.table = MergedTable(
            spark, path, lambda df: first_per_key(df, [key], latest_first)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted rows and their `last_lsn` as of `version` (default: latest)."""
        return (
            self.table.read(version).filter(~col("deleted")).drop("deleted", "from_log")
        )

    def start(self, base: DataFrame) -> None:
        """If the replica is new, write `base`, a snapshot that predates all changes, as version 0."""
        if not self.table.exists():
            initial_metadata = [lit(None).cast("bigint"), lit(False), lit(False)]
            self.table.replace(
                base.withColumns(dict(zip(self._BOOKKEEPING, initial_metadata)))
            )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge changes into a new table version. Replaying earlier changes is safe."""
        updates = filter_row_changes(changes).select(
            self._key,
            *row_image("after", value_columns(self._columns(), self._key)),
            col("lsn").alias("last_lsn"),
            (col("op") == "D").alias("deleted"),
            lit(True).alias("from_log"),
        )
        self.table.merge(updates, batch_id)

    def follow(
        self,
        base: DataFrame | None,
        source_dir: str,
        run_config: Run,
        after_lsn: int | None = None,
    ) -> DataFrame:
        """Merge the change files in `source_dir`, initializing from `base` if the replica is new.

        If every row already reflects all changes up to some LSN, pass it as `after_lsn`.
        """
        if base is not None:
            self.start(base)
        changes = read_change_stream(self._columns(), self._key, source_dir, run_config)
        if after_lsn is not None:
            changes = changes.filter(col("lsn") > after_lsn)
        run_batches(changes, self.merge, run_config)
        return self.read()

    def _columns(self) -> DataFrame:
        return self.table.unfolded().drop(*self._BOOKKEEPING)


class LatestEvents:
    """Maintains each entity's latest event by ID, keeping the first arrival among duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        latest_first = [desc("event_id"), "feed_offset"]
        self.table = MergedTable(
            spark, path, lambda df: first_per_key(df, ENTITY_KEY, latest_first)
        )

    def read(self) -> DataFrame:
        """Return the latest event for each non-deleted entity."""
        return self.table.read().filter(~is_tombstone())

    def follow(self, source_dir: str, run_config: Run) -> DataFrame:
        """Merge the event feed files in `source_dir`."""
        columns = [*EVENT_COLUMNS, "feed_offset"]
        if not self.table.exists():
            self.table.replace(
                empty_dataframe(self._spark, schemas.EVENT_FEED).select(*columns)
            )
        feed = read_stream(self._spark, source_dir, schemas.EVENT_FEED, run_config)
        run_batches(feed.select(*columns), self.table.merge, run_config)
        return self.read()


class History:
    """An SCD Type 2 history of a table, corrected when changes arrive late.

    A batch rewrites a key's history only from the entry just before its earliest incoming change.
    For in-order changes, that is one stored entry per key, regardless of history length. Entries
    closed before the batch's minimum LSN are filtered out in the scan.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        self.table = MergedTable(spark, path, self._corrected)

    def read(self) -> DataFrame:
        """Return one row per version, with its validity interval in LSNs and commit times."""
        return (
            self.table.read()
            .filter(col("state").isNotNull())
            .withColumnsRenamed({"lsn": "from_lsn", "committed_at": "valid_from"})
            .select(
                self._key,
                "version_no",
                "state.*",
                "from_lsn",
                "to_lsn",
                "valid_from",
                "valid_to",
            )
        )

    def follow(self, base: DataFrame, source_dir: str, run_config: Run) -> DataFrame:
        """Merge the change files in `source_dir`, seeding a new history with one version per base row."""
        if not self.table.exists():
            first_version = {
                "version_no": lit(1).cast("bigint"),
                "to_lsn": lit(None).cast("bigint"),
                "valid_to": lit(None).cast("timestamp"),
            }
            self.table.replace(base_states(base, self._key).withColumns(first_version))
        changes = read_change_stream(base, self._key, source_dir, run_config)
        entries = with_state_after_change(changes, value_columns(base, self._key))
        run_batches(
            entries.select(self._key, "lsn", "committed_at", "state"),
            self._merge,
            run_config,
        )
        return self.read()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        min_lsn = batch.agg(F.min("lsn")).first()[0]
        if min_lsn is None:
            return
        with Scratch(batch.sparkSession) as scratch:
            changes = scratch.keep(first_per_key(batch, ["lsn"], ["lsn"]))
            affected = scratch.keep(self._steps_to_redo(changes, min_lsn))
            renumbered = Slices(affected, [self._key], ["lsn"]).scan(
                affected,
                version_no=running_sum("step"),
                next=lead_struct("lsn", "committed_at"),
            )
            end_columns = col("next.lsn").alias("to_lsn"), col(
                "next.committed_at"
            ).alias("valid_to")
            self.table.merge(
                renumbered.select(*batch.columns, "version_no", *end_columns), batch_id
            )

    def _steps_to_redo(self, changes: DataFrame, min_lsn: int) -> DataFrame:
        """Return each changed key's entries from its earliest new change on, plus the preceding one.

        `step` is the entry's version number increment. The preceding entry carries its existing
        version number instead, to seed the running sum.
        """
        key = self._key
        to_lsn = col("to_lsn")
        needs_recompute = col("lsn") >= col("since")
        stored = self.table.unfolded().filter(to_lsn.isNull() | (to_lsn >= min_lsn))
        entries = stored.unionByName(changes, allowMissingColumns=True)
        min_lsn_per_key = changes.groupBy(key).agg(F.min("lsn").alias("since"))
        affected = first_per_key(
            lookup_join(entries, min_lsn_per_key, [key], spread_by="lsn"),
            [key, when(needs_recompute, col("lsn"))],
            [desc_nulls_last("lsn"), *_latest_correction_order()],
        )
        step = when(needs_recompute, col("state").isNotNull().cast("int")).otherwise(
            col("version_no")
        )
        return affected.select(*changes.columns, step.alias("step"))

    def _corrected(self, entries: DataFrame) -> DataFrame:
        # Sorting by to_lsn clusters old, closed entries into row groups that scans can skip.
        latest_entries = first_per_key(
            entries, ["lsn", self._key], _latest_correction_order()
        )
        return latest_entries.sortWithinPartitions("to_lsn")


def _latest_correction_order() -> list[Column]:
    """Return the sort order that puts an entry's latest correction first.

    A late change can only increase an entry's version number and shorten its validity interval.
    """
    return [desc_nulls_last("version_no"), asc_nulls_last("to_lsn")]
