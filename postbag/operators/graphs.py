"""Graph traversals whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to shared scratch storage and reads only the rows that the previous
iteration left unresolved.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from postbag.operators.slices import Slices, sliced_join, drop_slice_column
from postbag.sources.scratch import Scratch, row_count


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each `node` by following its `parent` links.

    Returns `node`, its root as `top`, and the distance to the root as `depth`. If the root
    references a parent that does not exist, that parent is `missing_parent`. These three columns
    are null if the path reaches a cycle.

    Uses pointer jumping: each iteration extends an unfinished path by the entire path of the node
    it has reached, doubling the distance covered.
    """
    scratch = Scratch(nodes.sparkSession)
    finished = col("finished")
    paths = targets = scratch.keep(
        nodes.select(
            "node",
            col("node").alias("top"),
            lit(0).cast("bigint").alias("depth"),
            col("parent").alias("next"),
            col("parent").isNull().alias("finished"),
        )
    )
    results, prev_unfinished_count = [], None
    while True:
        results.append(paths.filter(finished).select("node", "top", "depth", "next"))
        unfinished = (
            paths.filter(~finished).withColumnRenamed("next", "via").drop("finished")
        )
        slices = Slices(unfinished, ["via"], ["node"])
        # An acyclic chain finishes at least one path per iteration, so no progress means only
        # paths that reach a cycle remain.
        if slices.row_count in (0, prev_unfinished_count):
            break
        prev_unfinished_count = slices.row_count
        extended = scratch.keep(_extend_paths(unfinished, targets, slices))
        paths = extended.drop("via", "via_depth")
        # A previously finished path can be needed again only if this iteration joined to it.
        finished_targets = extended.filter(
            finished & col("via_depth").isNotNull()
        ).select("via", "top", "via_depth", "next", "finished")
        targets = paths.union(finished_targets.distinct())
    return (
        reduce(DataFrame.union, results)
        .unionByName(unfinished.select("node"), allowMissingColumns=True)
        .withColumnRenamed("next", "missing_parent")
    )


def find_connected_groups(
    memberships: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Find connected components of `member`s that share a `link`, directly or transitively.

    Labels each member with a `group`, the ID of one member of its component. Rows with different
    `scope` values are never connected. Members of a link are connected to a single hub member
    rather than pairwise.
    """
    scratch = Scratch(memberships.sparkSession)
    memberships = scratch.keep(memberships.select(*scope, "member", "link").distinct())
    hubs = memberships.groupBy(*scope, "link").agg(
        _min_by_hash("member", 0).alias("other")
    )
    edges = sliced_join(memberships, hubs, [*scope, "link"], spread_by="member")

    # Contract the graph: relabel each member with the lowest-hash member within two hops, until no
    # edge connects two different labels.
    label_mappings = []
    while row_count(edges := scratch.keep(_symmetrize_edges(edges, scope))):
        graph = _Graph(edges, scope)
        min_hash_label = _min_by_hash("group", len(label_mappings) + 1)
        one_hop_candidates = edges.withColumn(
            "group", explode(array("member", "other"))
        )
        one_hop_labels = one_hop_candidates.groupBy(*scope, "member").agg(
            min_hash_label.alias("group")
        )
        two_hop_candidates = _reverse_edges(
            graph.with_names(edges, one_hop_labels), scope
        ).select(*one_hop_labels.columns)
        labels = two_hop_candidates.groupBy(*scope, "member").agg(
            min_hash_label.alias("group")
        )
        label_mappings.append(scratch.keep(labels))
        edges = graph.renamed(label_mappings[-1])

    members = memberships.select(*scope, "member").distinct()
    if not label_mappings:
        return members.withColumn("group", col("member"))
    final_labels = label_mappings.pop()
    for earlier_labels in reversed(label_mappings):
        later_labels = final_labels.select(*scope, "member", "group").toDF(
            *scope, "group", "later"
        )
        joined = sliced_join(
            earlier_labels,
            later_labels,
            [*scope, "group"],
            spread_by="member",
            how="left",
        )
        final_labels = joined.select(
            *scope, "member", coalesce("later", "group").alias("group")
        )
    labelled_members = members.join(final_labels, [*scope, "member"], "left")
    return labelled_members.withColumn("group", coalesce("group", "member"))


class _Graph:
    """A materialized edge list. It is symmetric, so joins on either endpoint can share slices."""

    def __init__(self, edges: DataFrame, scope: Sequence[str]):
        self._edges = edges
        self._scope = scope
        self._slices = Slices(edges, [*scope, "member"], ["other"])

    def with_names(self, edges: DataFrame, labels: DataFrame) -> DataFrame:
        """Add the `group` label of each edge's `member`."""
        return drop_slice_column(self._slices.join(edges, labels))

    def renamed(self, labels: DataFrame) -> DataFrame:
        """Return the edges with both endpoints replaced by their group labels."""
        # Keep the original IDs until both joins are done. They spread a hot key's rows across
        # slices, which the new labels would not.
        one_end_labelled = _reverse_edges(
            self.with_names(self._edges, labels), self._scope
        )
        both_ends_labelled = self.with_names(
            one_end_labelled.withColumnRenamed("group", "other_group"), labels
        )
        return both_ends_labelled.select(*self._scope, "group", "other_group").toDF(
            *self._edges.columns
        )


def _extend_paths(paths: DataFrame, targets: DataFrame, slices: Slices) -> DataFrame:
    target_paths = targets.toDF(
        "via", "via_top", "via_depth", "via_next", "via_finished"
    )
    target_missing = col("via_depth").isNull()
    return slices.join(paths, target_paths, "left").select(
        "node",
        coalesce("via_top", "top").alias("top"),
        coalesce(col("depth") + 1 + col("via_depth"), "depth").alias("depth"),
        when(target_missing, col("via")).otherwise(col("via_next")).alias("next"),
        (target_missing | col("via_finished")).alias("finished"),
        "via",
        "via_depth",
    )


def _min_by_hash(member_col: str, seed: int) -> Column:
    """Return the member with the lowest hash.

    Using the lowest ID instead would contract an ordered chain one node at a time.
    """
    return min_by(member_col, xxhash64(member_col, lit(seed)))


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    reversed_edge = struct(col("other").alias("member"), col("member").alias("other"))
    return (
        edges.filter(col("member") != col("other"))
        .select(*scope, inline(array(struct("member", "other"), reversed_edge)))
        .distinct()
    )


def _reverse_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.select(*scope, "other", "member", "group").toDF(
        *scope, "member", "other", "group"
    )
