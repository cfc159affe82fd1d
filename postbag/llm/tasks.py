"""Helpers for running Python in Spark tasks over size-bounded Arrow batches."""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote, unquote
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

import postbag
from postbag.sources import files
from postbag.sources.scratch import Scratch

BATCH_BYTES = 2 * 2**20

# Smaller inputs are not worth a shuffle, and larger ones already have enough row groups.
_REPARTITION_SIZE_RANGE = range(2**20, 2**30)

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library's source to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(postbag.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{Scratch(spark).new_path()}/postbag-{uuid.uuid4().hex}.zip"
    files.write(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path for use in a task."""
    scheme, authority, path = re.fullmatch(r"([^:/]+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as `text`, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few mid-sized files across all cores. Other input is unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return df
    input_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return df.repartition(parallelism) if input_bytes in _REPARTITION_SIZE_RANGE else df


def batch_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`. An oversized item gets its own."""
    prefix_sums = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(prefix_sums):
        cutoff = prefix_sums[start] - weights[start] + max_weight
        stop = max(start + 1, int(np.searchsorted(prefix_sums, cutoff, side="right")))
        yield slice(start, stop)
        start = stop


def batch_texts(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Batch texts into slices of about `max_bytes` bytes, without splitting any text."""
    return batch_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_text_partitions(
    docs_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `func` to each partition, in size-bounded batches of `passthrough_cols` and `text`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk] for batch in batches for chunk in batch_texts(batch["text"])
        )

    ship_library(docs_df.sparkSession)
    return repartition_small_input(
        docs_df.select(*passthrough_cols, sanitize_text())
    ).mapInArrow(map_partition, schema)


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row: `passthrough_cols`, then the output of `func` for its text."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, texts = batch.columns
            columns = [*passthrough_arrays, *func(texts)]
            yield pa.record_batch(columns, names=[str(i) for i in range(len(columns))])

    passthrough_ddl = docs_df.select(*passthrough_cols).schema.toNullable().toDDL()
    return map_text_partitions(
        docs_df, map_batches, f"{passthrough_ddl}, {schema}", passthrough_cols
    )


def map_buckets(
    df: DataFrame,
    keys: Sequence[Column | str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    rows_per_bucket: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Hash-partition by `keys` into buckets of about `rows_per_bucket` and apply `func` to each.

    The caller must bound the number of rows per key. `df` is counted first; if it is not
    materialized, pass a materialized DataFrame of similar size as `like` to be counted instead.
    """
    spark = df.sparkSession
    row_count = (df if like is None else like).count()
    num_buckets = max(
        spark.sparkContext.defaultParallelism, row_count // rows_per_bucket + 1
    )
    ship_library(spark)
    return (
        df.withColumn("bucket", pmod(xxhash64(*keys), lit(num_buckets)).cast("int"))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )
