"""Lookup joins that add a column to stored documents without shuffling their text.

A regular join shuffles both sides once the lookup table is too large to broadcast. Here only the
join keys are shuffled, each tagged with its source *chunk*, a range of rows within a file (the
`stretch` column). The matches are written as one small partition per chunk, and the task that
rescans a chunk reads only that partition.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, floor, xxhash64

from postbag.llm.tasks import resolve_arrow_path, ship_library
from postbag.operators.slices import sliced_join
from postbag.session import can_broadcast
from postbag.sources import files
from postbag.sources.scratch import Scratch, materialize

_STRETCH_ROWS = 2**18


def lookup_wide_rows(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join wide rows to a materialized (key, value) lookup table with unique keys.

    The lookup table is broadcast if its measured size allows. Otherwise, `rows` is materialized
    first unless it is a direct Parquet scan, and is shuffled only if Arrow cannot access the
    scratch folder. Null keys never match, and a hot key is joined once per chunk, not once per row.
    """
    spark, (join_key, value_col) = rows.sparkSession, lookup_df.columns
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), join_key, "left")
    rows = rows if _is_parquet_scan(rows) else materialize(rows)
    folder = f"{files.ensure_directory(spark, Scratch(spark).new_path())}/stretches"
    if not _arrow_reaches(folder):
        return sliced_join(rows, lookup_df, [join_key], spread_by=None, how="left")

    metadata = rows.metadataColumn("_metadata")
    chunk_col = xxhash64(
        metadata["file_path"], floor(metadata["row_index"] / _STRETCH_ROWS)
    )
    keys_df = rows.select(chunk_col.alias("stretch"), join_key)
    entries_df = keys_df.distinct().join(lookup_df.hint("merge"), join_key)
    # Write a partition for every chunk, so that a missing one is an error rather than "no match".
    entries_df = entries_df.unionByName(
        keys_df.select("stretch").distinct(), allowMissingColumns=True
    )
    entries_df.repartition("stretch").write.partitionBy("stretch").parquet(folder)

    @arrow_udf(lookup_df.schema[value_col].dataType)
    def lookup_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        filesystem, path = resolve_arrow_path(folder)

        @lru_cache(1)
        def read_partition(chunk_id: int) -> pa.Table:
            return pq.read_table(
                f"{path}/stretch={chunk_id}", filesystem=filesystem, partitioning=None
            )

        for chunk_ids, keys in batches:
            lookup_table = pa.concat_tables(
                map(read_partition, chunk_ids.unique().to_pylist())
            )
            indices = pc.index_in(
                keys, value_set=lookup_table[join_key].cast(keys.type), skip_nulls=True
            )
            yield lookup_table[value_col].take(indices).combine_chunks()

    ship_library(spark)
    return rows.withColumn(value_col, lookup_values(chunk_col, join_key))


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Check that the plan only filters and projects Parquet, so chunks are stable across scans."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    while plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _arrow_reaches(folder: str) -> bool:
    try:
        resolve_arrow_path(folder)
    except (OSError, pa.ArrowException):
        return False
    return True
