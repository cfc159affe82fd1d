"""Running metrics and alerts computed with stateful streaming aggregations.

Duplicates and corrections can arrive at any time, so the state holds a few values per event or
change and never expires. It is stored in RocksDB across the executors. The output tables are tied
to that state: a run with a new checkpoint resets them and rebuilds them from the source.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from postbag import schemas
from postbag.functions import utc
from postbag.functions.integers import floor_to_multiple
from postbag.operators.changes import filter_row_changes
from postbag.operators.picks import first_per_key
from postbag.schemas import EVENT_KEY
from postbag.sources import files
from postbag.sources.ledger import append
from postbag.sources.scratch import Scratch
from postbag.sources.tables import empty_dataframe
from postbag.sources.versions import MergedTable, VersionedTable
from postbag.streaming.runner import Run, read_stream, run_batches


class GroupTotals:
    """Per-group row count and column sum, maintained incrementally from a table's change log.

    The base table is read only once, at initialization. Missing changes produce incorrect or even
    negative totals, which are not corrected.
    """

    def __init__(self, spark: SparkSession, path: str, group_col: str, amount_col: str):
        self._group = group_col
        self._amount = amount_col
        self.table = MergedTable(spark, path, self._add_up)

    def read(self) -> DataFrame:
        """Return `row_count` and the total amount per group, including groups that are now empty."""
        return self.table.read().withColumn(
            self._amount, col(self._amount).cast("bigint")
        )

    def follow(self, base_df: DataFrame, changes_df: DataFrame, run: Run) -> DataFrame:
        """Apply each change in the stream exactly once to the base table's totals."""

        def build_delta(image: str, sign: int, excluded_op: str) -> Column:
            delta_cols = self._entry(f"{image}_", sign)
            return when(col("op") != excluded_op, struct(*delta_cols))

        def compute_deltas(batch_df: DataFrame) -> DataFrame:
            deltas = array(build_delta("before", -1, "I"), build_delta("after", 1, "D"))
            return batch_df.filter("is_new").select(inline(array_compact(deltas)))

        columns = (self._group, self._amount)
        image_cols = [
            f"{image}_{name}" for image in ("before", "after") for name in columns
        ]
        grouped = _with_batch_time(filter_row_changes(changes_df)).groupBy(
            "lsn", "op", *image_cols
        )
        initial_df = self._add_up(base_df.select(*self._entry("", 1)))
        _accumulate_deltas(
            grouped.agg(_is_new()), compute_deltas, initial_df, self.table, run
        )
        return self.read()

    def _entry(self, prefix: str, sign: int) -> list[Column]:
        amount = coalesce(col(prefix + self._amount), lit(0)).cast("decimal(20, 0)")
        return [
            col(prefix + self._group).alias(self._group),
            lit(sign).alias("row_count"),
            (amount * sign).alias(self._amount),
        ]

    def _add_up(self, deltas_df: DataFrame) -> DataFrame:
        # Use decimals so partial sums cannot overflow in any arrival order if the final total fits.
        return deltas_df.groupBy(self._group).agg(
            F.sum("row_count").alias("row_count"),
            F.sum(self._amount).cast("decimal(38, 0)").alias(self._amount),
        )


class FeedHealth:
    """Counts of rows, distinct events, late rows and rows with headers, by producer and event hour."""

    _HOUR = ["producer", "hour_start"]
    _FIGURES = """
        producer string, hour_start timestamp, row_count bigint, event_count bigint,
        late_rows bigint, header_rows bigint
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after_us: int = 10 * utc.MINUTE_US
    ):
        self._spark = spark
        self._late_after_us = late_after_us
        self.table = MergedTable(spark, path, self._combine)

    def read(self) -> DataFrame:
        """Return one row of metrics for each producer and hour with data."""
        return self.table.read()

    def follow(self, source: str, run: Run) -> DataFrame:
        """Update the metrics from the feed files in `source`."""
        is_late = utc.micros_between("occurred_at", "received_at") > self._late_after_us
        # Aggregate at two grains in one pass: per event, to detect new events, and per hour
        # (null event_id), for the running row counts.
        aggregated_df = (
            _with_batch_time(read_stream(self._spark, source, schemas.EVENT_FEED, run))
            .withColumn("hour_start", utc.hour_start("occurred_at"))
            .withColumn("event_id", explode(array("event_id", lit(None))))
            .groupBy("event_id", *self._HOUR)
            .agg(
                count("*").alias("row_count"),
                count_if(is_late).alias("late_rows"),
                count("headers").alias("header_rows"),
                _is_new(),
            )
        )
        new_event_flag = (col("event_id").isNotNull() & col("is_new")).cast("bigint")
        _accumulate_deltas(
            aggregated_df,
            lambda batch_df: batch_df.withColumn("event_count", new_event_flag),
            empty_dataframe(self._spark, self._FIGURES),
            self.table,
            run,
        )
        return self.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        # Row counts are cumulative, so the maximum for each hour is its latest value.
        return df.groupBy(*self._HOUR).agg(
            F.max("row_count").alias("row_count"),
            F.sum("event_count").alias("event_count"),
            F.max("late_rows").alias("late_rows"),
            F.max("header_rows").alias("header_rows"),
        )


class DeliveryAlerts:
    """Alerts for events not delivered within a deadline measured from their first arrival.

    An event is 'late' if it was delivered after `due_at`, and 'overdue' if it is undelivered and
    the clock (the latest delivery time seen) has passed `due_at`. An alert is retracted if later
    data invalidates it.

    Events that are not yet due, and any updates to them, are stored as pending records partitioned
    by due hour. Each batch reads only the partitions that its deliveries advance the clock through.
    """

    _NOTE = """
        event_id bigint, producer string, due_at timestamp, delivered_at timestamp, batch_id bigint
    """

    def __init__(
        self, spark: SparkSession, path: str, deadline_us: int = 15 * utc.MINUTE_US
    ):
        self._spark = spark
        self._deadline_us = deadline_us
        self._path = path
        self._clock = VersionedTable(spark, f"{path}/clock")
        latest_first = [desc("batch_id"), desc_nulls_last("alert")]
        self.table = MergedTable(
            spark,
            f"{path}/alerts",
            lambda df: first_per_key(df, EVENT_KEY, latest_first),
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        active_df = self.table.read().filter(col("alert").isNotNull())
        return active_df.select(
            "producer", "event_id", "due_at", "delivered_at", "alert"
        )

    def follow(self, feed_source: str, ledger_source: str, run: Run) -> DataFrame:
        """Update the alerts by matching the event feed against the delivery ledger."""
        feed_df = read_stream(self._spark, feed_source, schemas.EVENT_FEED, run)
        ledger_df = read_stream(
            self._spark, ledger_source, schemas.DELIVERY_LEDGER, run
        )
        events_df = (
            feed_df.select(*EVENT_KEY, "received_at")
            .unionByName(
                ledger_df.select(*EVENT_KEY, "delivered_at"), allowMissingColumns=True
            )
            .groupBy(*EVENT_KEY)
            .agg(
                utc.add_micros(F.min("received_at"), self._deadline_us).alias("due_at"),
                F.min("delivered_at").alias("delivered_at"),
                unix_micros(F.max("delivered_at")).alias("now_us"),
                (F.min("received_at") < F.max("received_at")).alias(
                    "due_may_have_moved"
                ),
            )
        )
        run_batches(events_df, self._judge, run, mode="update")
        if not self.table.exists():
            self._judge(empty_dataframe(self._spark, events_df.schema), 0)
        return self.read()

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pending records are tied to streaming state, so a new checkpoint starts a new generation.
        previous_us, generation = (
            self._clock.read().first() if batch_id else (None, uuid.uuid4().hex)
        )
        pending_dir = f"{self._path}/waiting/{generation}"
        due_us = unix_micros("due_at")
        is_undelivered = col("delivered_at").isNull()
        with Scratch(self._spark) as scratch:
            batch_df = scratch.keep(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            clock_df = batch_df.agg(
                greatest(F.max("now_us"), lit(previous_us)).alias("now_us")
            )
            now_us = clock_df.first().now_us
            is_due = coalesce(due_us < lit(now_us), lit(False))
            is_late = col("delivered_at") > col("due_at")
            alert = when(is_late, "late").when(is_undelivered & is_due, "overdue")

            events_df = batch_df.dropna(subset="due_at")
            due_df = self._notes(pending_dir, previous_us, now_us)
            latest_due_df = first_per_key(due_df, EVENT_KEY, [desc("batch_id")])
            overdue_df = latest_due_df.filter(is_undelivered).join(
                events_df, EVENT_KEY, "left_anti"
            )
            # A null alert retracts an alert or supersedes a pending record with a stale due time.
            may_supersede = (due_us < lit(previous_us)) | col("due_may_have_moved")
            updates_df = events_df.filter(alert.isNotNull() | may_supersede).select(
                *due_df.columns
            )
            alerts_df = updates_df.unionByName(overdue_df).withColumn("alert", alert)
            if batch_id:
                self.table.merge(alerts_df, batch_id)
            else:
                self.table.replace(alerts_df)

            due_hour = floor_to_multiple(due_us, utc.HOUR_US).alias("hour_us")
            pending_df = (
                events_df.filter(~is_due)
                .select(*due_df.columns, due_hour)
                .hint("rebalance", "hour_us")
            )
            append(pending_df.write.partitionBy("hour_us"), pending_dir)
            # Commit the clock last so a retried batch still finds the events it marked overdue.
            self._clock.replace(clock_df.withColumn("generation", lit(generation)))
        self._clock.retire_now_and_then(batch_id)

    def _notes(
        self, pending_dir: str, previous_us: int | None, now_us: int | None
    ) -> DataFrame:
        """Read the pending records with a due time in `[previous_us, now_us)`."""
        start_us = -(2**63) if previous_us is None else previous_us
        partition_dirs = [
            partition_dir
            for partition_dir in files.glob_paths(
                self._spark, f"{pending_dir}/hour_us=*"
            )
            if now_us != previous_us
            and start_us - utc.HOUR_US < int(partition_dir.rpartition("=")[2]) < now_us
        ]
        if not partition_dirs:
            return empty_dataframe(self._spark, self._NOTE)
        pending_df = self._spark.read.schema(self._NOTE).parquet(*partition_dirs)
        return pending_df.filter(unix_micros("due_at").between(start_us, now_us - 1))


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    return stream_df.withColumn("batch_time", current_timestamp())


def _is_new() -> Column:
    """Return an aggregate expression that is true for groups seen only in the current batch.

    `dropDuplicates` would also work, but shuffles every duplicate of a row to one task. Partial
    aggregation combines the duplicates before the shuffle.
    """
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def _accumulate_deltas(
    stream_df: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    initial_df: DataFrame,
    table: MergedTable,
    run: Run,
) -> None:
    """Merge each micro-batch's deltas into a table exactly once."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(initial_df)
        if table.ends_with(batch_id):
            # Already merged before a restart. The batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(compute_deltas(batch_df), batch_id)

    run_batches(stream_df, merge_batch, run, mode="update")
    if not table.exists():
        table.replace(initial_df)
