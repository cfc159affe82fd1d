"""Tests for token counting against the SentencePiece library."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from postbag.llm import plans
from postbag.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_texts,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

FRAGMENTS = [*"ae .\n\r\t19é漢😀▁", "  ", " " * 17, "the", "ing", "<s>", "====", "tion"]


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.from_file(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_counts_match_sentencepiece(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_concatenated_vocabulary_count_matches_sentencepiece(counter, library):
    text = "".join(library.id_to_piece(list(range(len(library)))))
    assert counter.count(text) == len(library.encode(text))


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    char_ranks = dict.fromkeys("▁abc", 9)
    assert PieceCounter(char_ranks | {"ab": 0, "bc": 1, "▁ab": 2}).count("abc") == 2
    assert PieceCounter(char_ranks | {"ab": 1, "bc": 0, "▁ab": 2}).count("abc") == 3
    assert PieceCounter(char_ranks | {"ab": 0, "bc": 0, "▁ab": 2}).count("abc") == 2


def test_merges_pieces_across_word_boundaries():
    assert (
        PieceCounter(dict.fromkeys("▁ab", 9) | {"▁a": 0, "▁b": 1, "▁a▁b": 2}).count(
            "a b"
        )
        == 1
    )


def test_counts_each_edge_case_and_duplicate_row(spark, counter, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, "twice"), (99, "twice")]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    expected = [
        (n, len((t or "").encode()), len(library.encode(t or ""))) for n, t in rows
    ]
    assert to_multiset(count_tokens(docs_df, counter)) == Counter(expected)
    assert count_tokens(docs_df.limit(0), counter).collect() == []


def test_plan_flags_texts_exceeding_context_window(spark, sample_folder, library):
    expected = Counter(
        (doc_id, len(text.encode()), token_count, token_count > 4096)
        for doc_id, text in read_texts(sample_folder).items()
        for token_count in [len(library.encode(text))]
    )
    assert to_multiset(plans.token_counts(spark, sample_folder)) == expected
    assert any(exceeds_context for *_, exceeds_context in expected)
