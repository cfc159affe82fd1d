"""Tests comparing graph operators with sequential reference implementations."""

import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from postbag.operators.graphs import find_roots, find_connected_groups
from postbag.sources.scratch import Scratch
from tests.support import to_multiset, make_df

pytestmark = pytest.mark.usefixtures("evenly_sliced")


def walk_to_root(parents, node):
    current = node
    for depth in range(len(parents)):
        if parents[current] not in parents:
            return node, current, depth, parents[current]
        current = parents[current]
    return node, None, None, None


def reference_components(memberships):
    components = {member: frozenset([member]) for member, _ in memberships}
    first_member_by_link = {}
    for member, link in memberships:
        merged = (
            components[member]
            | components[first_member_by_link.setdefault(link, member)]
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_find_roots_handles_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    parents = {0: None, 1000: 1000, 1001: 5000}
    parents |= {node: node - 1 for node in range(1, 300)}
    parents |= {node: 300 + (node + 1) % 7 for node in range(300, 307)}
    parents |= {node: 299 for node in range(400, 700)}
    for node in range(700, 1000):
        parents[node] = rng.choice(
            [None, 1000, 1001, 303, *[node - 1] * 20, rng.randrange(node)]
        )
    roots_df = find_roots(make_df(spark, "node bigint, parent bigint", parents.items()))
    assert to_multiset(roots_df) == Counter(
        walk_to_root(parents, node) for node in parents
    )


def test_find_roots_converges_in_few_iterations_on_long_chain(spark):
    chain_df = spark.range(2000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    with mock.patch.object(
        Scratch, "keep", autospec=True, side_effect=Scratch.keep
    ) as keep_spy:
        depths = to_multiset(find_roots(chain_df), "node", "depth")
    assert depths == Counter((node, node) for node in range(2000))
    assert keep_spy.call_count <= 13


def test_connected_components_match_reference_within_each_scope(spark):
    rng = random.Random(0)
    edges_by_scope = {
        "chain": [(n, n + step) for n in range(200) for step in (0, 1)],
        "star": [(n, 0) for n in range(200)] * 2 + [(500, 1)],
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(220)],
    }
    rows = [(scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges]
    components_df = find_connected_groups(
        make_df(spark, "scope string, member int, link int", rows), ["scope"]
    )

    actual = defaultdict(list)
    for scope, member, component in to_multiset(
        components_df, "scope", "member", "group"
    ).elements():
        actual[scope, component].append(member)
    assert sorted(
        (scope, sorted(members)) for (scope, _), members in actual.items()
    ) == sorted(
        (scope, sorted(component))
        for scope, edges in edges_by_scope.items()
        for component in reference_components(edges)
    )


def test_link_shared_by_all_members_does_not_skew_partitions(spark):
    star_df = spark.range(500).selectExpr("id AS member", "0 AS link")
    assert list(to_multiset(find_connected_groups(star_df), "group").values()) == [500]
