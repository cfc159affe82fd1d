"""An append-only Parquet table, deduplicated by key."""

import secrets
from collections.abc import Sequence
from contextlib import ExitStack
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, substring_index
from pyspark.sql.types import StructType

from postbag.functions import bitsets
from postbag.functions.integers import quotient
from postbag.session import can_broadcast
from postbag.sources import files
from postbag.sources.scratch import cached
from postbag.sources.tables import empty_dataframe

# Minimum id range per partition, for sequential ids and for LSNs (byte offsets) respectively.
ID_BLOCK_SIZE = 1_000_000
LSN_BLOCK_SIZE = 100_000_000

_FILES_PER_BLOCK = 16
_FEW_BLOCKS = 8

# The block size grows until the first batch spans few partitions or averages enough rows in each.
_WIDENING_FACTOR = 32
_MIN_PARTITION_LIMIT = 64
_MIN_ROWS_PER_PARTITION = 1000


class Ledger:
    """A table range-partitioned by its first key column, a 64-bit id.

    A row's partition is derived from its key, never from a timestamp. Duplicates therefore share a
    partition, and a batch is checked only against the partitions that its ids map to. The stored
    data is the only progress state, so appends are idempotent and safe to retry or resume.
    Concurrent writers are not supported.

    A partition spans `block` ids, or a multiple of that if the first batch has sparse ids. The
    block size is persisted with the ledger and is fixed from then on.

    `folders` lists partition columns that precede the id range. They are not read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        block: int = ID_BLOCK_SIZE,
        folders: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._narrowest = block
        self._folders = list(folders)
        self._first_blocks = WeakKeyDictionary()

    def exists(self) -> bool:
        """Return whether the ledger has been initialized and so may contain rows."""
        return self._block() is not None

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._load([self._path] if self.exists() else [])

    def near(self, df: DataFrame) -> DataFrame:
        """Read stored rows with ids close to those in `df`, a superset of the key matches."""
        paths = self._touched(df)
        id_column = col(self._keys[0])
        stored = self._load(paths)
        # A single late row pulls in a whole partition, so prefilter stored rows before any shuffle.
        word_indexes = df.select(
            bitsets.word_index(id_column).alias("_word")
        ).distinct()
        if len(paths) > _FEW_BLOCKS and can_broadcast(word_indexes):
            join_condition = bitsets.word_index(id_column) == col("_word")
            return stored.join(broadcast(word_indexes), join_condition, "left_semi")
        return stored

    def whole_blocks(self, df: DataFrame | None = None) -> DataFrame:
        """Read the full partitions that `df` maps to (all by default), adding `id_block`."""
        stored = self.read() if df is None else self._load(self._touched(df))
        return stored.withColumn(
            "id_block", quotient(self._keys[0], self._block() or 1)
        )

    def append_new(
        self,
        df: DataFrame,
        source: DataFrame | None = None,
        position: str | None = None,
    ) -> None:
        """Append rows whose key is not already stored. Keys must be unique within `df`.

        If given, `source` (the raw input of `df`) determines the id ranges to check, which avoids
        computing `df` twice. If rows are expected to arrive ordered by a `position` column, any row
        that arrives after a stored duplicate with a higher position is reported by `overtaken`.
        """
        source = df if source is None else source
        with ExitStack() as stack:
            if block := self._block():
                stored = self.near(source)
                if position:
                    stored = stack.enter_context(
                        cached(stored.select(*self._keys, position))
                    )
                    self._note_overtaken(source, stored, position)
                df = df.join(stored.select(*self._keys), self._keys, "left_anti")
            elif block := self._fitting_block(source):
                files.touch(self._spark, f"{self._path}/_ids_per_block/{block}")
            else:
                return
            append(block_writer(df, self._keys[0], block, self._folders), self._path)

    def overtaken(self) -> DataFrame:
        """Return keys for which a late duplicate had a `position` below the `stored_position`."""
        schema = self._load([]).select(*self._keys).schema
        schema = StructType(
            [*schema, *StructType.fromDDL("position long, stored_position long")]
        )
        if not files.exists(self._spark, self._overtaken_path):
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._overtaken_path).distinct()

    @property
    def _overtaken_path(self) -> str:
        return f"{self._path}/_overtaken/rows"

    def _note_overtaken(self, df: DataFrame, stored: DataFrame, position: str) -> None:
        stored = stored.withColumnRenamed(position, "stored_position")
        combined = df.select(position).unionByName(stored, allowMissingColumns=True)
        min_position, has_late_rows = combined.agg(
            F.min(position), F.min(position) < F.max("stored_position")
        ).first()
        # Skip the join when rows arrive in order, as no stored row can have a higher position.
        if has_late_rows:
            incoming = df.groupBy(*self._keys).agg(F.min(position).alias("position"))
            candidates = stored.filter(col("stored_position") > min_position)
            out_of_order = incoming.join(candidates, self._keys).filter(
                "position < stored_position"
            )
            append(out_of_order.write, self._overtaken_path)

    def _block(self) -> int | None:
        for marker in files.glob_paths(
            self._spark, f"{self._path}/_ids_per_block/[0-9]*"
        ):
            return int(marker.rpartition("/")[2])
        # Legacy ledgers have no block size marker and use the minimum block size.
        return self._narrowest if self._folders_named("*") else None

    def _fitting_block(self, df: DataFrame) -> int | None:
        """Return the smallest block size that avoids over-partitioning, or None for no rows."""
        block = self._narrowest
        while True:
            partition_counts = df.groupBy(quotient(self._keys[0], block)).count()
            num_partitions, total_rows = partition_counts.agg(
                count("*"), F.sum("count")
            ).first()
            if not num_partitions:
                return None
            if num_partitions <= max(
                _MIN_PARTITION_LIMIT, total_rows // _MIN_ROWS_PER_PARTITION
            ):
                return block
            block *= _WIDENING_FACTOR

    def _touched(self, df: DataFrame) -> list[str]:
        """Return the paths of the existing partitions that the ids in `df` map to."""
        if not (block := self._block()):
            return []
        blocks_df = df.select(
            quotient(self._keys[0], block).alias("id_block")
        ).distinct()
        if df not in self._first_blocks:
            self._first_blocks[df] = blocks_df.take(_MIN_PARTITION_LIMIT + 1)
        if len(id_blocks := self._first_blocks[df]) <= _MIN_PARTITION_LIMIT:
            # Look up each partition by name to avoid listing all of them.
            return [
                path
                for (id_block,) in id_blocks
                for path in self._folders_named(id_block)
            ]
        paths_df = self._spark.createDataFrame(
            pa.table({"path": pa.array(self._folders_named("*"), pa.string())})
        )
        join_condition = substring_index("path", "=", -1).try_cast("long") == col(
            "id_block"
        )
        return [
            row.path
            for row in paths_df.join(blocks_df, join_condition, "left_semi").collect()
        ]

    def _folders_named(self, id_block: int | str) -> list[str]:
        parent_glob = "*/" * len(self._folders)
        return files.glob_paths(
            self._spark, f"{self._path}/{parent_glob}id_block={id_block}"
        )

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


def block_writer(
    df: DataFrame,
    id_column: str,
    block: int = ID_BLOCK_SIZE,
    folders: Sequence[str] = (),
) -> DataFrameWriter:
    """Return a writer that partitions by `id_block`, with a few id-sorted files per partition.

    Rows are distributed to tasks in id ranges of one sixteenth of a block. The rebalance hint
    splits oversized shuffle partitions further and coalesces small ones.
    """
    with_blocks = df.withColumns(
        {
            "id_block": quotient(id_column, block),
            "_file": quotient(id_column, max(block // _FILES_PER_BLOCK, 1)),
        }
    )
    return (
        with_blocks.hint("rebalance", *folders, "_file")
        .drop("_file")
        .sortWithinPartitions(*folders, "id_block", id_column)
        .write.partitionBy(*folders, "id_block")
    )


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a directory that may contain leftovers from a crashed write.

    Hadoop's committer publishes everything under `_temporary/<attempt>`, including completed task
    output from a crashed write. Using a random attempt id keeps that output out of this commit.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).parquet(path)
