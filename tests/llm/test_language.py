"""Tests for language identification: hyperdimensional profile correctness and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from postbag.llm import language, plans
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, values

LANGUAGES = ["de", "en", "es"]
TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(LANGUAGES * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, None, "fr"),
        (91, "123", "it"),
        (92, generate_text(1, 50), None),
    ]
    return language.train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + invalid_rows).repartition(3)
    )


def reference_profile(text, dimensions):
    letters = "".join(c.lower()[0] if c.isalpha() else "\0" for c in f" {text} ")
    code_points = np.array([ord(c) for c in re.sub("\0+", "\0", letters)])
    vectors = language.letter_vectors(code_points, dimensions).astype(int)
    trigram_vectors = (
        np.roll(vectors[:-2], 2, axis=1)
        * np.roll(vectors[1:-1], 1, axis=1)
        * vectors[2:]
    )
    return trigram_vectors.sum(axis=0)


def test_profile_equals_sum_of_trigram_vectors():
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(3000))
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(1, 900),
            generate_text(2, 900, "de"),
            cjk_text,
        ]
    ]
    expected = [reference_profile(text, 100) for text in texts]
    assert np.array_equal(
        language.compute_text_profiles(pa.array(texts), 100), expected
    )


def test_prototype_equals_normalized_sum_of_training_profiles(model):
    assert model.languages == LANGUAGES
    for lang, prototype in zip(LANGUAGES, model.prototypes):
        profile_sum = sum(
            reference_profile(text, 2048)
            for _, text, label in TRAINING_ROWS
            if label == lang
        )
        assert np.allclose(prototype, profile_sum / np.linalg.norm(profile_sum))


def test_predicts_language_and_cosine_score_for_unseen_texts(spark, model):
    texts = [generate_text(100 + n, 12, lang) for n, lang in enumerate(LANGUAGES * 20)]
    predictions = collect_by_id(
        language.identify_languages(make_documents_df(spark, texts), model)
    )
    assert [predictions[n]["lang_pred"] for n in range(60)] == LANGUAGES * 20
    profile = reference_profile(texts[0], 2048)
    cosine = model.prototypes[0] @ profile / np.linalg.norm(profile)
    assert predictions[0]["score"] == pytest.approx(cosine)


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 50_000, 'de')} {generate_text(2, 450_000, 'es')}"
    predictions = language.identify_languages(make_documents_df(spark, [text]), model)
    assert values(predictions, "lang_pred") == ["es"]


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    for doc_id, row in collect_by_id(language.identify_languages(docs, model)).items():
        has_letter = any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or ""))
        assert row["lang_pred"] in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    accepted_rows = [
        (1, generate_text(7, 30)),
        (1, generate_text(7, 30)),
        (None, generate_text(8, 30, "de"), "wrong"),
        (0, "Ly."),
    ]
    rejected_rows = [
        (2, None),
        (3, "12 34"),
        (4, "漢字とかなだけで書いた、どの言語にも似ていない長めの文章です"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, accepted_rows + rejected_rows)
    )
    filtered = language.keep_known_languages(docs, model)
    assert filtered.columns == docs.columns and to_multiset(filtered) == to_multiset(
        docs.filter("doc_id < 2 is not false")
    )
    assert language.keep_known_languages(docs.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(spark, ["words", "1"])
    empty_model = language.train_language_model(docs)
    predictions = language.identify_languages(docs, empty_model)
    assert to_multiset(predictions) == Counter([(0, "und", 0), (1, "und", 0)])
    assert values(language.keep_known_languages(docs, empty_model), "doc_id") == [0]


def test_training_excludes_held_out_labels(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS)
    relabelled = docs.withColumn(
        "lang", when(plans.held_out(4), "xx").otherwise(col("lang"))
    )
    assert relabelled.filter("lang = 'xx'").count()
    assert plans.build_language_model(relabelled).languages == LANGUAGES


def test_plan_is_accurate_on_held_out_documents(spark, sample_folder):
    predictions = plans.document_languages(spark, sample_folder)
    eval_df = predictions.filter("held_out and lang_pred != 'und'").join(
        plans.load(spark, sample_folder, "documents"), "doc_id"
    )
    outcomes = to_multiset(eval_df, expr("lang = lang_pred"))
    assert outcomes.total() > 200 and outcomes[(True,)] / outcomes.total() > 0.98
