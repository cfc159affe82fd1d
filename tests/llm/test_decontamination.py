"""Tests comparing seeded alignment with brute-force alignment on synthetic benchmark items."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from postbag.llm import plans
from postbag.llm.alignment import align
from postbag.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, values

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_score(item, passage):
    previous_row = [0] * (len(passage) + 1)
    best_score = 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = previous_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, previous_row[i + 1] - 2, row[-1] - 2))
        previous_row = row
        best_score = max(best_score, *row)
    return best_score


def word_ngrams(words):
    return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}


def perturb_text(text, edit_rate, rng):
    """Simulate a paraphrase by randomly substituting, deleting and inserting words."""
    edits = ["other", "other", "", "{} added"]
    return " ".join(
        rng.choice(edits).format(w) if rng.random() < edit_rate else w
        for w in text.split()
    )


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 4, (200, 9))
    passages = rng.integers(0, 4, (200, 25))
    for item, passage, score, start, end in zip(
        items, passages, *align(items, passages)
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )
        assert reference_score(item, passage[start + 1 : end]) < score
        assert reference_score(item, passage[: end - 1]) < score


@pytest.mark.parametrize(
    "options", [{}, {"block_parts": 5}, {"min_similarity": 0.7, "seed_words": 3}]
)
def test_seeded_alignment_matches_brute_force(spark, options):
    rng = random.Random(2)
    items = [
        generate_text(n, length)
        for n, length in enumerate([4, 7, 12, 16, 20, 33, 48, 64, 64])
    ]
    texts = [
        f"{generate_text(n, rng.randrange(150))} {perturb_text(rng.choice(items), edit_rate, rng)} {generate_text(-n, 9)}"
        for n in range(100, 400)
        for edit_rate in [n % 6 / 10]
    ]
    expected = Counter(
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(words_of, items))
        for score in [reference_score(item, words_of(text))]
        if score
        >= max(
            2 * len(item) * options.get("min_similarity", 0.5), 2 * min(len(item), 8)
        )
        or word_ngrams(item) & word_ngrams(words_of(text))
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    matches = find_contamination(make_documents_df(spark, texts), benchmark, **options)
    assert 100 < len(expected) < 280
    assert to_multiset(matches, "doc_id", "item_id", "score") == expected


def test_detects_long_item_when_no_part_meets_threshold(spark):
    words = [f"word{i}" for i in range(96)]
    edit_positions = {10, 21, *range(32, 64), 74, 85} - set(range(35, 61, 5))
    perturbed = [
        "other" if i in edit_positions else word for i, word in enumerate(words)
    ]
    assert (
        max(
            reference_score(words[:64], perturbed),
            reference_score(words[32:], perturbed),
        )
        < 64
    )
    assert not word_ngrams(words) & word_ngrams(perturbed)
    text = " ".join(perturbed)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    matches = find_contamination(make_documents_df(spark, [text]), benchmark)
    expected = Counter([(102, 102 / 192, 0, len(text))])
    assert (
        to_multiset(matches, "score", "similarity", "span_start", "span_end")
        == expected
    )


@pytest.mark.parametrize("options", [{}, {"block_parts": 20}])
def test_seeded_alignment_matches_brute_force_for_long_items_and_parts(spark, options):
    def compute_expected_score(item, passage):
        if (full_score := reference_score(item, passage)) >= len(item):
            return full_score
        if full_score < 26:
            return 0
        last_start = max(len(item) - 64, 0)
        parts = [
            item[start : start + 64]
            for start in {*range(0, last_start, 32), last_start}
        ]
        scored_parts = [(reference_score(part, passage), part) for part in parts]
        match_scores = [
            n
            for n, part in scored_parts
            if n >= len(part) or word_ngrams(part) & word_ngrams(passage)
        ]
        return max(match_scores, default=0)

    rng = random.Random(3)
    items = [
        generate_text(n, length) for n, length in enumerate([30, 65, 96, 128, 129, 300])
    ]
    texts = [
        f"{generate_text(n, rng.randrange(400))} {perturb_text(rng.choice(items), edit_rate, rng)} {generate_text(-n, 9)}"
        for n in range(100, 190)
        for edit_rate in [n % 6 / 10]
    ]
    expected = Counter(
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(words_of, items))
        if (score := compute_expected_score(item, words_of(text)))
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    matches = find_contamination(make_documents_df(spark, texts), benchmark, **options)
    assert 40 < len(expected) < 90
    assert to_multiset(matches, "doc_id", "item_id", "score") == expected


def test_alignment_does_not_overflow_on_long_passage():
    passage = np.arange(60_000)[None]
    assert np.ravel(align(passage[:, -20:], passage)).tolist() == [40, 59_980, 60_000]


def test_span_covers_match_regardless_of_case_and_punctuation(spark):
    item = generate_text(1, 30, "es")
    variant = item.upper().replace(" ", ",\n— ")
    texts = [
        f"😀 {generate_text(2, 200_000, 'de')}: {variant}! {variant}",
        variant,
        generate_text(3, 500, "es"),
    ]
    matches = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_df(spark, BENCHMARK_SCHEMA, [(7, item)]),
        )
    )
    assert sorted(matches) == [0, 1]
    for doc_id, row in matches.items():
        start = texts[doc_id].index(variant)
        assert row["similarity"] == 1
        assert (row["span_start"], row["span_end"]) == (start, start + len(variant))


def test_detects_heavily_duplicated_excerpt_of_long_item(spark):
    item = generate_text(1, 1000)
    excerpt = " ".join(item.split()[417:457])
    docs = make_documents_df(spark, [excerpt] * 200 + [" ".join(item.split()[:12])])
    matches = find_contamination(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert values(matches, "doc_id") == list(range(200))


def test_detects_exact_13_gram_when_all_seed_ngrams_are_frequent(spark):
    words = generate_text(1, 100).split()
    excerpts = [
        " ".join(words[start : start + size])
        for size in (13, 12)
        for start in range(88)
    ]
    frequent_ngrams = [" ".join(words[start : start + 6]) for start in range(15)] * 30
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    matches = find_contamination(
        make_documents_df(spark, excerpts + frequent_ngrams), benchmark
    )
    assert values(matches, "doc_id") == list(range(88))


def test_does_not_match_across_document_boundaries(spark):
    words = generate_text(1, 8).split()
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, " ".join(words[:4])), (2, " ".join(words[4:]))]
    ).coalesce(1)
    assert (
        find_contamination(
            docs, make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
        ).collect()
        == []
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 20)
    benchmark_rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, benchmark_rows)
    clean_rows = list(enumerate(EDGE_CASE_TEXTS)) + [(50, "twice")] * 2
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, clean_rows + [(60, item)] * 2 + [(None, item)])
    )
    expected_pairs = Counter(
        (doc_id, item_id) for doc_id in (60, None) for item_id in (1, None)
    )
    assert (
        to_multiset(find_contamination(docs, benchmark), "doc_id", "item_id")
        == expected_pairs
    )
    filtered = drop_contaminated(docs, benchmark)
    assert filtered.columns == docs.columns and to_multiset(
        filtered, "doc_id", "text"
    ) == Counter(clean_rows)


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [generate_text(1, 20)])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_plan_matches_substring_search(spark, sample_folder):
    def read_normalized_texts(table):
        texts = read_texts(sample_folder, table)
        return [
            (row_id, f" {' '.join(words_of(text))} ") for row_id, text in texts.items()
        ]

    items = read_normalized_texts("benchmark")
    expected_pairs = [
        (n, i)
        for n, text in read_normalized_texts("documents")
        for i, item in items
        if item in text
    ]
    assert expected_pairs
    assert to_multiset(
        plans.benchmark_leaks(spark, sample_folder), "doc_id", "item_id"
    ) == Counter(expected_pairs)
