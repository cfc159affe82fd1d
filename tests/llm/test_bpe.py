"""Tests comparing the streaming BPE encoder and decoder with the `tokenizers` library."""

import hashlib
import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postbag.llm import bpe, plans
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

FRAGMENTS = [
    *"ab '\n\t1é漢😀-<|>",
    "'ll",
    "'s",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "the",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 700, 1501])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=8).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return plans.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(vocabulary, text, chunk_size):
    encoder = bpe.Encoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return [*itertools.chain(*encoded_chunks, encoder.feed("", last=True))]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.sampled_from([1, 2, 3, 7, 13, 100, 9000]))
def test_token_ids_are_independent_of_chunk_size(vocabulary, library, text, chunk_size):
    assert encode_in_chunks(vocabulary, text, chunk_size) == expected_ids(library, text)


def test_encoding_matches_reference_across_unicode(vocabulary, library):
    code_points = itertools.chain(
        range(0xD800), range(0xE000, 0x34000), range(0xE0000, 0xE0200)
    )
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_in_chunks(vocabulary, text, 9000) == expected_ids(library, text)


def test_non_bmp_character_does_not_affect_bmp_pretokenization(vocabulary):
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1" for code_point in range(2**16)
    )
    assert vocabulary.split(f"{text} 😀") == [*vocabulary.split(text), " 😀"]


@pytest.mark.parametrize(
    "unit", ["a", "-", " ", "\n", "7", "é", "thequick", "😀", "word "]
)
def test_encoder_buffer_is_bounded_for_long_words(vocabulary, library, unit):
    encoder = bpe.Encoder(vocabulary)
    ids = []
    chunk = unit * 100
    for _ in range(100):
        ids += encoder.feed(chunk)
        assert len(encoder.pending) < vocabulary.step_bytes + 32
    assert [*ids, *encoder.feed("", last=True)] == expected_ids(library, chunk * 100)


@pytest.mark.parametrize("seed", range(30))
def test_tokens_before_lookahead_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 6:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens:
            tokens.append(b"".join(pair))
            merges.append(pair)
    token_bytes = [*(bytes([byte]) for byte in range(256)), *tokens[3:]]
    small_vocabulary = bpe.Vocabulary(
        {token: n for n, token in enumerate(token_bytes)}, merges, {}
    )
    for _ in range(200):
        text = b"".join(rng.choices(tokens, k=12))
        prefix_length = rng.randrange(len(text))
        prefix_ids = small_vocabulary.merge(text[:prefix_length])
        end_offsets = itertools.accumulate(
            len(token_bytes[token_id]) for token_id in prefix_ids
        )
        num_stable = sum(
            end <= prefix_length - small_vocabulary.lookahead for end in end_offsets
        )
        assert prefix_ids[:num_stable] == small_vocabulary.merge(text)[:num_stable]


def test_required_lookahead_depends_on_merge_order():
    merges = [(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert bpe.required_lookahead(merges) == 3
    assert bpe.required_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError, match="earlier tokens"):
        bpe.required_lookahead([(b"ab", b"c"), (b"a", b"b")])


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50300), max_size=12))
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    decoder = bpe.Decoder(vocabulary)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], last=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(tokenizer_file("word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    encoded = bpe.encode_documents(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS)), vocabulary
    )
    encoded_by_id = collect_by_id(encoded)
    decoded_by_id = collect_by_id(bpe.decode_documents(encoded, vocabulary))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert encoded_by_id[doc_id]["token_ids"] == expected_ids(library, text)
        assert decoded_by_id[doc_id]["text"] == (text or "")


def test_encoding_handles_duplicates_null_ids_and_empty_input(spark, vocabulary):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "b")])
    encoded = bpe.encode_documents(docs, vocabulary, decode=True)
    assert to_multiset(encoded, "doc_id", "decoded") == Counter(
        {(1, "a"): 2, (None, "b"): 1}
    )
    assert bpe.encode_documents(docs.limit(0), vocabulary).collect() == []


def test_decoding_skips_null_and_unknown_token_ids(spark, vocabulary):
    df = spark.sql(
        "VALUES (1, array(64, null, -5, 99999, 65)), (2, null) t(doc_id, token_ids)"
    )
    assert to_multiset(bpe.decode_documents(df, vocabulary)) == Counter(
        [(1, "ab"), (2, "")]
    )


def test_plan_digests_match_reference(spark, sample_folder, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, text in read_texts(sample_folder).items()
        for ids in [expected_ids(library, text)]
    )
    assert to_multiset(plans.encoded_documents(spark, sample_folder)) == expected
