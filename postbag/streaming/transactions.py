"""Buffer a CDC stream so that only complete transactions are emitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructType

from postbag.operators.picks import first_per_key
from postbag.operators.slices import Slices, drop_slice_column, filter_by_keys
from postbag.sources.ledger import Ledger
from postbag.sources.scratch import Scratch
from postbag.sources.tables import empty_dataframe
from postbag.sources.versions import MergedTable
from postbag.streaming.runner import Run, read_stream, run_batches

_CHANGE_KEY = ["tx_id", "lsn"]


class TransactionBuffer:
    """Buffers each change until all `tx_size` changes of its transaction have arrived.

    Changes are buffered in a table rather than in a single task's state, so a bulk transaction of
    any size is distributed across the cluster. There is no timeout, and duplicate rows do not count
    toward completion. Released changes are removed from the table whenever it is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._held = MergedTable(spark, f"{path}/held", self._unreleased)
        self._released = Ledger(spark, f"{path}/released", schema, _CHANGE_KEY)
        most_received_first = [desc("received")]
        self._status = MergedTable(
            spark,
            f"{path}/status",
            lambda df: first_per_key(df, ["tx_id"], most_received_first),
        )

    def status(self) -> DataFrame:
        """Return one row per transaction, marked `released` only once all its changes are readable."""
        return self._status.read()

    def released(self) -> DataFrame:
        """Return the released changes, without duplicates."""
        return self._released.read()

    def held(self) -> DataFrame:
        """Return the buffered changes of incomplete transactions."""
        return self._unreleased(self._stored_held())

    def tidy(self) -> list[str]:
        """Compact the buffer to remove released changes, and expire all earlier versions.

        Call this between batches. Returns the leftovers reported by `VersionedTable.retire`.
        """
        self._held.replace(self.held())
        return [*self._held.retire(keep=1), *self._status.retire(keep=1)]

    def follow(self, source_dir: str, run_config: Run) -> DataFrame:
        """Ingest the change files in `source_dir` and return the transaction status."""
        if not self._status.exists():
            empty_df = empty_dataframe(self._spark, self._schema)
            self._status.replace(_compute_transaction_status(empty_df, empty_df))
        run_batches(
            read_stream(self._spark, source_dir, self._schema, run_config),
            self._admit,
            run_config,
        )
        return self.status()

    def _admit(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self._spark) as scratch:
            buffered, released = self._stored_held(), self._released.near(batch)
            if self._held.exists() or self._released.exists():
                batch_tx_ids = scratch.keep(batch.select("tx_id").distinct())
                buffered, released = (
                    filter_by_keys(df, batch_tx_ids) for df in (buffered, released)
                )
            status = scratch.keep(
                _compute_transaction_status(batch, buffered.unionByName(released))
            )
            pending = batch.unionByName(buffered)
            changes = Slices(pending, ["tx_id"], ["lsn"]).join(
                first_per_key(pending, _CHANGE_KEY, ["lsn"]),
                status.select("tx_id", "released"),
            )
            changes = scratch.keep(drop_slice_column(changes))
            self._held.merge(
                changes.filter(~col("released")).drop("released"), batch_id
            )
            self._released.append_new(changes.filter("released").drop("released"))
            self._status.merge(status, batch_id)

    def _stored_held(self) -> DataFrame:
        return (
            self._held.unfolded()
            if self._held.exists()
            else empty_dataframe(self._spark, self._schema)
        )

    def _unreleased(self, changes: DataFrame) -> DataFrame:
        deduplicated = first_per_key(changes, _CHANGE_KEY, ["lsn"])
        return deduplicated.join(self._released.near(changes), _CHANGE_KEY, "left_anti")


def _compute_transaction_status(
    batch: DataFrame, previous_changes: DataFrame
) -> DataFrame:
    """Return the status of each transaction that has a change in the batch."""
    changes = (
        batch.withColumn("in_batch", lit(True))
        .unionByName(previous_changes.withColumn("in_batch", lit(False)))
        .groupBy("lsn", "tx_id", "tx_size", "committed_at")
        .agg(F.max("in_batch").alias("in_batch"))
    )
    return (
        changes.groupBy("tx_id")
        .agg(
            F.max("tx_size").alias("expected"),
            count("*").alias("received"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("committed_at").alias("committed_at"),
            F.max("in_batch").alias("in_batch"),
        )
        .filter("in_batch")
        .drop("in_batch")
        .withColumn("released", col("received") >= col("expected"))
    )
