"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from postbag.llm import plans, simhash
from postbag.llm.components import STAR_EDGES_SCHEMA, connected_components
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - n
        for n, bits in enumerate(zip(*hashes))
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts, max_distance=3):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return fingerprints, reference_components(fingerprints, edges)


def generate_near_duplicates(seed, count):
    """Yield texts that each differ from the previous text by one word."""
    rng = random.Random(seed)
    words = generate_text(seed, 400).split()
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(3, 1024), (3, 24), (0, 1), (5, 64)]
)
def test_groups_match_brute_force(spark, as_if_large, distance, cell_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 150),
        *generate_near_duplicates(2, 20),
        *[generate_text(3, 9)] * 90,
    ]
    random.Random(0).shuffle(texts)
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, max_distance=distance, cell_rows=cell_rows
    )
    fingerprints, component_ids = reference_groups(dict(enumerate(texts)), distance)
    actual = Counter(
        (n, signed_hash % 2**64, root)
        for n, signed_hash, root in to_multiset(groups_df).elements()
    )
    assert actual == Counter(
        (n, fingerprints[n], component_ids[n]) for n in fingerprints
    )


def test_fingerprint_uses_every_word_of_long_text(spark):
    text = generate_text(1, 150_000)
    [(_, signed_hash)] = simhash.compute_fingerprints(
        make_documents_df(spark, [text])
    ).collect()
    assert signed_hash % 2**64 == reference_fingerprint(text)


def test_pivots_prune_most_distant_pairs_without_false_negatives():
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    neighbors = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for value in fingerprints
    ]
    batches = simhash.iter_candidate_pairs(
        np.zeros(600),
        np.array(fingerprints + neighbors, np.uint64),
        3,
        simhash.generate_pivots(32),
    )
    candidates = {
        frozenset(pair) for a, b in batches for pair in zip(a.tolist(), b.tolist())
    }
    assert (
        candidates >= set(map(frozenset, zip(fingerprints, neighbors)))
        and len(candidates) < 310
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(1).sample(range(-500, 500), 1000)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(1000, 2000)),
        *((2999, leaf) for leaf in range(2000, 2999)),
    ]
    roots_df = connected_components(
        make_df(spark, STAR_EDGES_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    )
    component_ids = reference_components(set(itertools.chain(*edges)), edges)
    assert to_multiset(roots_df) == Counter(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    expected = [(3, text_a), (9, text_b), (None, text_b), (1, None)]
    rows = [(5, text_a.upper()), (3, text_a), *expected, (2, "")]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(4, "a"), (4, "a"), (None, "a"), (None, "b")]
    )
    groups_df = simhash.find_near_duplicate_groups(docs_df)
    expected = Counter({(4, 4): 2, (None, 4): 1, (None, None): 1})
    assert to_multiset(groups_df, "doc_id", "component_id") == expected
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_plan_matches_brute_force(spark, sample_folder):
    fingerprints, component_ids = reference_groups(read_texts(sample_folder))
    expected = Counter(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )
    assert to_multiset(plans.near_duplicates(spark, sample_folder)) == expected
