"""A splittable WARC reader that verifies the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload,
so it only emits candidates: each offset that parses as a record, and the offset of its successor.
The real records are the candidates that are reachable from the start of the file.

Reachability is computed by pointer jumping at two levels. Within a split, it maps each candidate to
the offset at which its chain exits the split. Across splits, self-joins double the span of those
pointers on each iteration, so a file with n splits takes about log2(n) iterations.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from postbag.functions.integers import floor_to_multiple
from postbag.llm.tasks import BATCH_BYTES, resolve_arrow_path, ship_library
from postbag.llm.warc_format import GZIP_MAGIC, PLAIN_MAGIC, Record, read_record_at
from postbag.session import get_conf_bytes, get_shuffle_partitions
from postbag.sources.scratch import Scratch

_TASKS_PER_CORE = 4
_BUFFER_BYTES = 2**19

_CANDIDATES_SCHEMA = """
    file string, size bigint, start bigint,
    offsets array<bigint>, successors array<bigint>, exits array<bigint>
"""
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files at `path`.

    Returns each record's `file`, `offset`, `record_type`, `url`, header `fields` by lowercase name,
    `payload`, `payload_bytes` and `payload_digest` (Base32 SHA-1). Revisit records have a null
    payload and report their declared size and digest. If `payloads` is false, all payloads are null.

    If a file's record chain breaks before its end, raises ValueError with the offset. If `strict`
    is false, the records before the break are returned instead. Empty files and directories return
    no rows. `split_bytes` defaults to Spark's maximum file partition size.
    """
    split_bytes = split_bytes or get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    ship_library(spark)
    scratch = Scratch(spark)
    listing_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = scratch.keep(
        listing_df.selectExpr("path as file", "length as size").where("size > 0")
    )
    splits_df = files_df.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes}L)) as start"
    )
    num_tasks = min(
        max(splits_df.count(), 1), _TASKS_PER_CORE * get_shuffle_partitions(spark)
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _scan_record_candidates(**split, length=split_bytes)
                for split in batch.to_pylist()
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(**split, payloads=payloads)

    candidates_df = scratch.keep(
        splits_df.repartition(num_tasks).mapInArrow(scan_splits, _CANDIDATES_SCHEMA)
    )
    entries_df = _resolve_split_entries(candidates_df, scratch)
    if strict:
        _validate_record_chains(files_df, entries_df)
    split_start = floor_to_multiple(col("offset"), split_bytes).alias("start")
    split_entries_df = entries_df.select(
        "file", split_start, col("offset").alias("entry")
    )
    verified_df = candidates_df.join(split_entries_df, ["file", "start"]).drop(
        "start", "exits"
    )
    return verified_df.repartition(num_tasks).mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _resolve_split_entries(candidates_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the entry `offset` and the `exit` of the real record chain in each split it visits."""
    join_keys = ["file", "offset"]
    pairs = inline(arrays_zip("offsets", "exits")).alias("offset", "exit")
    exploded_df = candidates_df.select("file", "size", pairs)
    targets_df = candidates_df.selectExpr(
        "file", "explode(array_union(exits, array(0L))) as offset"
    )
    next_entry = when(col("exit") < col("size"), col("exit"))
    entries_df = scratch.keep(
        exploded_df.join(targets_df, join_keys, "left_semi").select(
            *join_keys,
            "exit",
            next_entry.alias("jump"),
            (col("offset") == 0).alias("reached"),
        )
    )
    # After k iterations, a chain's first 2**k entries are reached, and a jump spans 2**k entries.
    while (active_df := entries_df.where("reached and jump is not null")).count():
        frontier_df = active_df.selectExpr("file", "jump as offset", "true as landed")
        next_jumps_df = entries_df.selectExpr(
            "file", "offset as jump", "jump as further"
        )
        entries_df = scratch.keep(
            entries_df.join(frontier_df, join_keys, "left")
            # Give each finished chain a unique join key to avoid skew on null.
            .withColumn("jump", coalesce("jump", -1 - col("offset")))
            .join(next_jumps_df, ["file", "jump"], "left")
            .selectExpr(
                *join_keys,
                "exit",
                "further as jump",
                "reached or landed is not null as reached",
            )
        )
    return entries_df.where("reached")


def _validate_record_chains(files_df: DataFrame, entries_df: DataFrame) -> None:
    ends_df = files_df.join(
        entries_df.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    )
    corrupt = (
        ends_df.where("end is distinct from size")
        .agg(F.min(struct("file", "end")))
        .first()[0]
    )
    if corrupt:
        raise ValueError(
            f"{corrupt.file} has no well-formed record at offset {corrupt.end or 0}"
        )


def _scan_record_candidates(
    file: str, size: int, start: int, length: int
) -> pa.RecordBatch:
    """Scan a split and return a single row listing all its candidate records."""
    gzipped = file.endswith(".gz")
    with _open(file) as stream:
        matches = _find_magic_offsets(
            stream, GZIP_MAGIC if gzipped else PLAIN_MAGIC, start, length
        )
        records = (
            (pos, read_record_at(stream, pos, size, gzipped, block=False))
            for pos in matches
        )
        pairs = [(offset, record.end) for offset, record in records if record]
    offsets, successors = np.array(pairs, np.int64).reshape(-1, 2).T
    *_, chain_ends = _iter_pointer_jumps(offsets, successors)
    arrays = {
        "offsets": [offsets],
        "successors": [successors],
        "exits": [successors[chain_ends]],
    }
    return pa.record_batch({"file": [file], "size": [size], "start": [start], **arrays})


def _read_split(
    file: str,
    size: int,
    offsets: list[int],
    successors: list[int],
    entry: int,
    payloads: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records in a split that are reachable from its `entry` offset."""
    record_offsets = np.array(offsets)
    is_reachable = record_offsets == entry
    for pointers in _iter_pointer_jumps(record_offsets, np.array(successors)):
        is_reachable[pointers[is_reachable]] = True
    rows, buffered_bytes = [], 0
    with _open(file) as stream:
        for offset in record_offsets[is_reachable].tolist():
            record = read_record_at(
                stream, offset, size, file.endswith(".gz"), block=True
            )
            rows.append(
                {"file": file, "offset": offset, **_record_to_row(record, payloads)}
            )
            buffered_bytes += max(len(record.block), record.end - offset)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_pointer_jumps(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... hops from each candidate until all reach their chain's end."""
    next_indices = np.searchsorted(offsets, successors)
    has_next = offsets.take(next_indices, mode="clip") == successors
    pointers = np.where(has_next, next_indices, np.arange(len(offsets)))
    yield pointers
    while not np.array_equal(doubled := pointers[pointers], pointers):
        yield (pointers := doubled)


def _record_to_row(record: Record, payloads: bool) -> dict:
    payload, size, digest = record.payload()
    return {
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "payload": payload if payloads else None,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _find_magic_offsets(
    stream: BinaryIO, magic: bytes, start: int, length: int
) -> Iterator[int]:
    """Yield each offset in the byte range at which the magic bytes begin."""
    for chunk_start in range(start, start + length, BATCH_BYTES):
        stream.seek(chunk_start)
        chunk_size = min(BATCH_BYTES, start + length - chunk_start)
        buffer = stream.read(chunk_size + len(magic) - 1)
        pos = -1
        while (pos := buffer.find(magic, pos + 1)) >= 0:
            yield chunk_start + pos
        if len(buffer) <= chunk_size:
            return


def _open(file: str) -> BinaryIO:
    fs, path = resolve_arrow_path(file)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)
