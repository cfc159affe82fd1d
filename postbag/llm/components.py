"""Connected components over edges between 64-bit node ids, for graphs with a few dense clusters.

Each iteration contracts every task's edges into stars, then applies pointer jumping: each edge is
redirected to its target's minimum target. Neither step adds edges, and the second halves path
lengths.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from postbag.llm.tasks import map_buckets
from postbag.operators.slices import sliced_join
from postbag.sources.scratch import Scratch, materialize

STAR_EDGES_SCHEMA = "node bigint, root bigint"

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its component.

    The edges must come from `contract_to_stars`, which leaves each node at most one outgoing edge
    per task.
    """

    def contract(bucket: pa.Table) -> pa.Table:
        return contract_to_stars(bucket["node"].to_numpy(), bucket["root"].to_numpy())

    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        while not _is_star_forest(edges):
            min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
            redirected = sliced_join(
                edges, min_roots, ["root"], spread_by="node", how="left"
            ).select("node", coalesce("onward", "root").alias("root"))
            contracted = map_buckets(
                redirected,
                ["node"],
                contract,
                STAR_EDGES_SCHEMA,
                _EDGES_PER_TASK,
                like=edges,
            )
            edges = scratch.keep(contracted.distinct())
        return materialize(edges)


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract each component to a star, with an edge from every other `node` to its smallest."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = inverse.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and every root has none."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (node, links, is_root)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("links") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
