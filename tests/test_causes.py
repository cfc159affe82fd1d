"""Tests for failure clustering against brute-force template comparison. Messages are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from postbag import schemas
from postbag.operators import causes
from postbag.sources.scratch import Scratch
from tests.support import make_df

WORDS = [
    "".join(letters) for letters in product("bdfgklmnpr", "aeiou", "jqxz", "aeiou")
]


def compute_actual_groups(spark, message_counts):
    rows = [
        {"failure_id": n, "message": text}
        for n, text in enumerate(Counter(message_counts).elements())
    ]
    groups = defaultdict(set)
    for row in causes.cluster_failures_by_cause(
        make_df(spark, schemas.SEND_FAILURES, rows)
    ).collect():
        groups[row.cause_id].add(row.message)
    return set(map(frozenset, groups.values()))


def brute_force_groups(messages):
    word_sets = {text: set(text.split()) for text in messages}
    doc_freq = Counter(word for words in word_sets.values() for word in words)
    idf = {
        word: math.ceil(100 * math.log1p(len(word_sets) / n))
        for word, n in doc_freq.items()
    }
    groups = {text: frozenset([text]) for text in word_sets}
    for left, right in combinations(word_sets, 2):
        intersection = word_sets[left] & word_sets[right]
        union = word_sets[left] | word_sets[right]
        if sum(map(idf.get, intersection)) >= 0.55 * sum(map(idf.get, union)):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def test_frequent_unrelated_templates_do_not_split_cluster(spark):
    frequent = ["socket read timed out", "connection closed by broker"]
    rare = ["broker connection timed out", "broker connection timed out, socket closed"]
    expected = {frozenset(frequent[:1]), frozenset(frequent[1:]), frozenset(rare)}
    assert compute_actual_groups(spark, frequent * 20 + rare) == expected


@pytest.mark.parametrize("sliced", [False, True])
def test_clusters_match_brute_force(spark, request, monkeypatch, sliced):
    if sliced:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(causes, "_PAIRS_PER_SLICE", 50)
    rng = random.Random(1)
    shared_words = WORDS[:30]
    unique_words = iter(WORDS[30:])
    counts = {f"{word} {next(unique_words)}": 9 for word in shared_words}
    for _ in range(200):
        words = rng.sample(shared_words[: rng.choice([12, 30, 30])], rng.randint(2, 7))
        for unique_count in rng.choices([0, 0, 1, 1, 2], k=rng.randint(1, 3)):
            counts[
                " ".join(words + [next(unique_words) for _ in range(unique_count)])
            ] = rng.randint(1, 3)
    expected = brute_force_groups(counts)
    assert 50 < len(expected) < len(counts) - 50
    assert compute_actual_groups(spark, counts) == expected


def test_edge_count_is_linear_for_templates_differing_by_one_name(spark):
    prefix = " ".join(WORDS[:40])
    rows = [(f"{prefix} {name}", 1) for name in WORDS[40:]]
    templates_df = make_df(spark, "member string, count bigint", rows)
    assert (
        causes._link_similar_templates(templates_df, Scratch(spark)).count()
        == len(rows) - 1
    )
