"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postbag.llm import plans
from postbag.llm.scoring import score_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def bits_with_context(text, depth):
    """Yield (bit prefix, reversed byte context, bit) for each bit of the text and its terminator."""
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for byte_index in range(depth, len(padded)):
        bits = f"{padded[byte_index]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], padded[byte_index - depth : byte_index][::-1], bit


def weighted_probability(seen):
    """Return the exact weighted probability of the (context, bit) pairs at one node."""
    estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


def reference_tree_score(text, training_texts, depth):
    """Return the log10 probability of the text under context-tree weighting.

    Each bit's probability is the ratio of the weighted probabilities with and without that bit.
    """
    trees = defaultdict(list)
    for training_text in training_texts:
        for prefix, context, bit in bits_with_context(training_text, depth):
            trees[prefix].append((context, bit))
    training_probs = {
        prefix: weighted_probability(seen) for prefix, seen in trees.items()
    }
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], (context, bit)])
            / training_probs.get(prefix, 1)
        )
        for prefix, context, bit in bits_with_context(text, depth)
    )


def assert_base_metrics(scores, texts):
    tokens_by_id = {
        n: [*(text or "").encode().lower().split(), None] for n, text in texts.items()
    }
    counts = Counter(
        t
        for n, tokens in tokens_by_id.items()
        if not scores[n]["held_out"]
        for t in tokens
    )
    total = counts.total()
    assert set(scores) == set(texts)
    for doc_id, tokens in tokens_by_id.items():
        row = scores[doc_id]
        known_count = sum(token in counts for token in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens),
            known_count,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-11)


@pytest.mark.parametrize(("depth", "broadcast_features"), [(2, 0), (4, 10), (6, 1000)])
def test_scores_match_reference(spark, depth, broadcast_features):
    texts = [
        "abab abab",
        "The cat, the HAT",
        "",
        "abab",
        "zébra",
        None,
        "that cat\n",
        "abab abab",
    ]
    docs_df = make_documents_df(spark, texts)
    scores = collect_by_id(
        score_documents(docs_df, col("doc_id") < 4, depth, broadcast_features)
    )
    assert_base_metrics(scores, dict(enumerate(texts)))
    for doc_id, text in enumerate(texts):
        expected = reference_tree_score(text, texts[:4], depth)
        symbol_count = len((text or "").encode()) + 1
        assert scores[doc_id]["held_out"] == (doc_id >= 4)
        assert scores[doc_id]["score"] == pytest.approx(expected, rel=1e-10)
        assert scores[doc_id]["bits_per_byte"] == pytest.approx(
            -expected * math.log2(10) / symbol_count
        )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 5000, "x" * 5001, generate_text(1, 500_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    scores = collect_by_id(
        score_documents(docs_df, col("doc_id") % 3 != 1, broadcast_features=50)
    )
    assert_base_metrics(scores, dict(enumerate(texts)))
    assert all(-math.inf < row["score"] < 0 for row in scores.values())


def test_scores_eight_bits_per_byte_without_training_data(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a b"), (1, "a b"), (None, None)])
    scores_df = score_documents(docs_df, lit(None).cast("boolean"))
    metrics = to_multiset(
        scores_df, "doc_id", "n_tokens", "base_score", F.round("bits_per_byte", 9)
    )
    assert metrics == Counter({(1, 3, 0, 8): 2, (None, 1, 0, 8): 1})


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, []), lit(True)).collect() == []


def test_plan_achieves_low_bits_per_byte_on_held_out_documents(spark, sample_folder):
    scores = collect_by_id(plans.document_scores(spark, sample_folder))
    texts = read_texts(sample_folder)
    assert_base_metrics(scores, texts)
    held_out_rows = [row for row in scores.values() if row["held_out"]]
    total_bits = -sum(row["score"] for row in held_out_rows) * math.log2(10)
    assert 100 < len(held_out_rows) < 200
    assert (
        total_bits / sum(len(texts[row["doc_id"]].encode()) for row in held_out_rows)
        < 2.6
    )
