"""Approximate nearest-neighbour search by inner product over sharded, robust-pruned graphs.

Vectors are hash-partitioned into shards by id, so clusters and frequent vectors cause no skew. Each
shard builds its own graph. Every query block is run against every shard, and the per-shard results
are merged. The index is a plain table that can be persisted and reused.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from postbag.llm.pruned_graph import Graph
from postbag.llm.tasks import lengths_to_offsets, ship_library
from postbag.sources.scratch import materialize

_INDEX_SCHEMA = """
    shard int, node int, vec_ids array<bigint>, vector array<double>, edges array<int>,
    is_entry boolean
"""
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_MIN_SHARD_ROWS = 256
_QUERY_BATCH_SIZE = 256

# Takes a shard's nodes and vectors. Returns a function mapping each query to a row of node ids.
_Finder = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]


def build_index(
    embeddings: DataFrame,
    max_degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
    rows_per_shard: int = 20_000,
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, in shards of up to about `rows_per_shard` rows.

    Each node has at most `max_degree` edges and lists all ids in its shard that share its vector.
    Rows are skipped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Vectors of different dimensions get separate graphs. Duplicate rows are
    indexed once, other columns are not read, and empty input produces an empty index.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    spark = embeddings.sparkSession
    num_rows = embeddings.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(num_rows / rows_per_shard), parallelism, 1)

    def build_shard(shard: pa.Table) -> pa.Table:
        unique_vectors, row_node_ids = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        sorted_node_ids, vec_ids = np.unique(
            [row_node_ids, shard["vec_id"].to_numpy()], axis=1
        )
        graph = Graph.build(
            _scale_to_float32(unique_vectors), max_degree, beam_width, alpha
        )
        node_ids = np.arange(len(unique_vectors), dtype=np.int32)
        return pa.table(
            {
                "shard": shard["shard"][: len(unique_vectors)],
                "node": node_ids,
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(sorted_node_ids)), vec_ids
                ),
                "vector": _to_list_array(unique_vectors),
                "edges": _to_list_array(graph.edges),
                "is_entry": np.isin(node_ids, graph.entries),
            }
        )

    ship_library(spark)
    sharded_df = valid_df.withColumn("shard", _hash_bucket(num_shards)).repartitionById(
        num_shards, "shard"
    )
    return materialize(
        sharded_df.groupBy("shard", "length").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 192,
    rows_per_block: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` has the same schema and validity rules as the embeddings. A query never matches its
    own id or vectors of a different dimension. The score is the double-precision inner product of
    the original vectors, with ties broken by lower id. Queries with the same id are ranked
    together. Each task holds one shard and about `rows_per_block` queries.
    """

    def make_graph_finder(
        nodes: pa.Table, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        entry_points = np.flatnonzero(nodes["is_entry"])
        graph = Graph(
            _scale_to_float32(vectors), _to_matrix(nodes["edges"]), entry_points
        )
        return lambda batch: graph.search(
            _scale_to_float32(batch, axis=1), max(beam_width, 2 * (k + 1))
        )

    return _search(index, queries, k, rows_per_block, make_graph_finder)


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int, rows_per_block: int = 20_000
) -> DataFrame:
    """Like `search_index`, but score every node. Provides the ground truth for `recall`."""

    def make_exact_finder(
        _: pa.Table, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: np.tile(
            np.arange(len(vectors), dtype=np.int32), (len(batch), 1)
        )

    return _search(index, queries, k, rows_per_block, make_exact_finder)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits_df = retrieved_df.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_block: int,
    make_finder: _Finder,
) -> DataFrame:
    ship_library(index.sparkSession)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / rows_per_block), 1)

    def replicate_to_tasks(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tasks_df = replicated_df.withColumn(
            "task", col("shard") * num_blocks + col("block")
        )
        return tasks_df.repartitionById(num_shards * num_blocks, "task").groupBy(
            "task", "length"
        )

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(nodes.sort_by("node"), query_block, k, make_finder)
            if nodes and query_block
            else []
        )
        return pa.Table.from_batches(batches, _RESULTS_SCHEMA)

    grouped_nodes = replicate_to_tasks(
        index.withColumn("length", size("vector")), "block", num_blocks
    )
    query_blocks_df = (
        _filter_valid_embeddings(queries)
        .distinct()
        .withColumn("block", _hash_bucket(num_blocks))
    )
    grouped_queries = replicate_to_tasks(query_blocks_df, "shard", num_shards)
    results_df = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = results_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, make_finder: _Finder
) -> Iterator[pa.RecordBatch]:
    """Yield the scored ids of each query's top `k + 1` nodes in a shard, excluding self-matches."""
    vectors = _to_matrix(nodes["vector"])
    find_candidates = make_finder(nodes, vectors)
    components = vectors.T.copy()
    # A node's ids are sorted and share a score, so only the first k + 1 can reach the top k.
    vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    min_ids = pc.list_element(vec_ids, 0).to_numpy()
    for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["vector"])
        candidates = find_candidates(queries)
        scores = sum(
            values[candidates] * query_values[:, None]
            for values, query_values in zip(components, queries.T)
        )
        top_indices = np.lexsort([min_ids[candidates], -scores, candidates < 0])[
            :, : k + 1
        ]
        candidates, scores = (
            np.take_along_axis(a, top_indices, axis=1) for a in (candidates, scores)
        )
        id_lists = vec_ids.take(candidates[candidates >= 0])
        parent_indices = id_lists.value_parent_indices().to_numpy()
        query_ids = batch["vec_id"].take(np.nonzero(candidates >= 0)[0][parent_indices])
        results = pa.record_batch(
            [query_ids, id_lists.flatten(), scores[candidates >= 0][parent_indices]],
            _RESULTS_SCHEMA,
        )
        yield results.filter(pc.not_equal(results["query_id"], results["vec_id"]))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>").alias("vector")
    non_null_df = embeddings.select(col("vec_id").cast("bigint"), vector).dropna()
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = non_null_df.filter(is_finite & exists("vector", lambda x: x != 0))
    return valid_df.withColumn("length", size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32 after max-abs scaling, globally or along `axis`, to avoid overflow."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
