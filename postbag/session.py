"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

MAX_BROADCAST_BYTES_KEY = "spark.postbag.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 16 * 2**20

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str | int] | None = None) -> SparkSession:
    """Get or create a session with convenient defaults that do not affect the library's results."""
    builder = SparkSession.builder.appName("postbag")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and so share its disk and memory."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as "128m", in bytes."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(key))


def can_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame to check whether its estimated size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    row_bytes = 8 * len(df.columns) + octet_length(struct("*").cast("string"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
