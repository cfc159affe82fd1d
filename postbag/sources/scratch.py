"""Working space: the folder that the cluster shares, `spark.checkpoint.dir`, and local disks."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postbag.session import is_local_mode
from postbag.sources import files

_row_counts = WeakKeyDictionary()


class Scratch:
    """A temporary directory for intermediate results.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained
    until the application exits, because the DataFrames that read from it are evaluated lazily.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark)
        self._system, self._own_folder = files.get_fs_and_path(spark, self._folder)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage and survive executor loss."""
        path = self.new_path()
        rows.write.parquet(path)
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        _row_counts[materialized_df] = None
        return materialized_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to its own scratch directory and read it back."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on executor disks for the duration of the block.

    As with shuffle files, the data need not fit in memory, and lost partitions are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def row_count(rows: DataFrame) -> int:
    """Return the row count, memoized for materialized DataFrames since they cannot change."""
    if rows not in _row_counts:
        return rows.count()
    if _row_counts[rows] is None:
        _row_counts[rows] = rows.count()
    return _row_counts[rows]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors.

    A checkpoint directory (`spark.checkpoint.dir`) is required except in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _local_scratch_dir()
    return f"{base_dir.rstrip('/')}/postbag-{uuid.uuid4().hex}"


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="postbag-")
