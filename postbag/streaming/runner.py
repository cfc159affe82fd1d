"""Run a streaming query in micro-batches until its input is drained or a stop is requested."""

import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postbag.session import overridden, get_shuffle_partitions
from postbag.sources import files

_POLL_SECONDS = 0.2
_HOLD_MILLIS = 60_000
_FILES_PER_TASK = 16

# A query captures the session config at startup, so queries must start one at a time.
_start_lock = threading.Lock()

# State never expires, so store it on disk. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StopRequest:
    """A graceful shutdown request, triggered by `make()`, a signal, or a marker file."""

    def __init__(self, marker_path: str | None = None):
        self._marker = marker_path
        self._made = threading.Event()

    def make(self) -> None:
        """Request a stop after the in-flight batch completes. Thread-safe."""
        self._made.set()

    def is_made(self, spark: SparkSession) -> bool:
        """Return whether a stop has been requested. Once true, it stays true."""
        if (
            self._marker
            and not self._made.is_set()
            and files.exists(spark, self._marker)
        ):
            self.make()
        return self._made.is_set()

    @contextmanager
    def on_signals(self) -> Iterator["StopRequest"]:
        """Handle SIGTERM and SIGINT within the block by requesting a stop instead of exiting."""
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.make())
            for signum in (signal.SIGTERM, signal.SIGINT)
        }
        try:
            yield self
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)


@dataclass(frozen=True)
class Run:
    """Configuration for a streaming run.

    By default, the query processes the data available at startup and then terminates. With a
    trigger `interval` such as "10 seconds", it polls for new files until `stop` is requested.
    `files_per_batch` limits the batch size per source and defaults to 16 files per shuffle
    partition. `after_batch` is called with the ID of each completed batch.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    stop: StopRequest = field(default_factory=StopRequest)
    after_batch: Callable[[int], None] = lambda batch_id: None


def read_stream(
    spark: SparkSession, path: str, schema: StructType | str, run: Run
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, oldest file first."""
    if files.is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    max_files = run.files_per_batch or _FILES_PER_TASK * get_shuffle_partitions(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    # By default, Spark skips files that are a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: Run,
    mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID, blocking until the query terminates.

    After a stop request, the in-flight batch completes and is committed to the checkpoint. The
    next batch is blocked before it has any side effects and is processed first on restart. Calling
    `query.stop()` directly would interrupt the in-flight batch instead.
    """
    spark = stream_df.sparkSession
    batch_blocked = threading.Event()

    def process_or_block(batch_df: DataFrame, batch_id: int) -> None:
        if run.stop.is_made(spark):
            batch_blocked.set()
            _wait_for_interruption(spark)
        process_batch(batch_df, batch_id)
        run.after_batch(batch_id)

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_or_block)
        .trigger(**trigger)
    )
    state_conf = {
        name: spark.conf.get(name, value) for name, value in _STATE_STORE_CONF.items()
    }
    with _start_lock, overridden(spark, state_conf):
        query = writer.start(checkpointLocation=run.checkpoint)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if (
                batch_blocked.is_set()
                or run.stop.is_made(spark)
                and not query.status["isTriggerActive"]
            ):
                break
    finally:
        query.stop()


def _wait_for_interruption(spark: SparkSession) -> NoReturn:
    """Block until `query.stop()` interrupts the batch, which Spark treats as a clean shutdown.

    Returning would commit the batch, and any other exception would fail the query.
    """
    try:
        spark._jvm.Thread.sleep(_HOLD_MILLIS)
    except Py4JJavaError as error:
        # Spark detects the interruption with a regex that overflows the stack on long traces.
        interruption = error.java_exception
        interruption.setStackTrace(interruption.getStackTrace()[:1])
        raise
    raise TimeoutError("nothing stopped the query; its batch is left for the next run")
