"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random bipolar vector. A trigram is encoded by binding: its letter
vectors are rotated by position and multiplied element-wise. A text profile bundles (sums) its
trigram vectors, and a language prototype bundles its text profiles. The predicted language is the
one whose prototype has the highest cosine similarity to the text profile.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from postbag.llm.alphabet import GAP, normalize_code_points
from postbag.llm.tasks import (
    batch_by_weight,
    map_text_partitions,
    ship_library,
    repartition_small_input,
    sanitize_text,
)

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_MAX_MODEL_VALUES = 2**23

# RMS norm of a profile with 25 distinct trigrams. Shorter texts score low for every language.
_MIN_INFORMATIVE_LENGTH = 5

# Profiles are computed in tiles of texts by trigrams, with one matrix multiplication per tile.
_TILE_TEXTS = 256
_TILE_BYTES = 2**21
_TILE_NGRAMS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and an L2-normalized prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between random vectors."""
        return 3 / math.sqrt(self.prototypes.shape[1])


def train_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train one prototype per `lang` by summing the profiles of its `text` values.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Raises
    ValueError for more than 2**23 / `dimensions` languages, because the model is broadcast later.
    """

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(float)
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            trigrams, text_indices = _extract_trigrams(batch["text"])
            label_indices = labels.indices.to_numpy()[text_indices]
            profiles = _bundle_trigrams(
                trigrams, label_indices, len(labels.dictionary), dimensions
            )
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                partial_sums[language] += profile
        for language, profile in partial_sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [language], "bundle": [profile]})

    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    profiles_df = (
        map_text_partitions(
            labelled_df,
            sum_profiles_by_language,
            "lang string, bundle array<double>",
            ["lang"],
        )
        .select("lang", posexplode("bundle").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "value")))["value"])
    )
    max_languages = _MAX_MODEL_VALUES // dimensions
    profile_rows = sorted(profiles_df.take(max_languages + 1))
    if len(profile_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit a model of this width"
        )
    prototypes = np.array([profile for _, profile in profile_rows]).reshape(
        -1, dimensions
    )
    return LanguageModel(
        [language for language, _ in profile_rows], _l2_normalize(prototypes)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted `lang_pred` and cosine similarity `score` in [0, 1].

    The prediction depends only on the text. It is "und" with score 0 if the text is null or has no
    letters, or if the model is empty. Ties go to the first language. Every input row yields one
    output row, including duplicates and rows with null ids. Other columns are not read.
    """
    texts_df = repartition_small_input(docs.select("doc_id", "text"))
    predictions_df = texts_df.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.lang_pred", "guess.score")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Filter to rows that contain letters and score at least `min_score` for some language.

    The default threshold drops only texts that match no language better than chance. Texts of only
    a few words are exempt from the threshold, and an empty model drops only texts without letters.
    Rows are evaluated independently and returned unchanged, including duplicates.
    """
    if min_score is None:
        min_score = model.chance_score if model.languages else 0.0
    prediction = _predict_language(docs.sparkSession, model).alias("guess")
    predictions_df = repartition_small_input(docs).select(
        struct("*").alias("row"), prediction
    )
    norm = col("guess.length")
    is_accepted = (norm > 0) & (
        (col("guess.score") >= min_score) | (norm < _MIN_INFORMATIVE_LENGTH)
    )
    return predictions_df.filter(is_accepted).select("row.*")


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the sum of the trigram vectors for each text."""
    return _bundle_trigrams(*_extract_trigrams(texts), len(texts), dimensions)


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar (+1/-1) vector for each code point, deterministic across machines."""
    num_bytes = math.ceil(dimensions / 8)
    digests = b"".join(
        hashlib.shake_128(n.to_bytes(4)).digest(num_bytes) for n in letters.tolist()
    )
    bits = np.unpackbits(
        np.frombuffer(digests, np.uint8).reshape(-1, num_bytes),
        axis=1,
        count=dimensions,
    )
    return 2 * bits.view(np.int8) - 1


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, length double")
    def predict(texts: pa.Array) -> pa.Array:
        sizes = np.maximum(
            pc.binary_length(texts).to_numpy(), _TILE_BYTES // _TILE_TEXTS
        )
        tiles = batch_by_weight(sizes, _TILE_BYTES)
        return pa.concat_arrays(
            [
                _find_nearest_language(texts[tile], broadcast_model.value)
                for tile in tiles
            ]
        )

    ship_library(spark)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it once per referenced field.
    return predict.asNondeterministic()(sanitize_text())


def _find_nearest_language(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    profiles = compute_text_profiles(texts, model.prototypes.shape[1])
    similarities = np.einsum("td,ld->tl", _l2_normalize(profiles), model.prototypes)
    norms = np.sqrt(np.square(profiles).mean(axis=1))
    labels = [
        model.languages[row.argmax()] if norm and model.languages else UNDETERMINED
        for row, norm in zip(similarities, norms)
    ]
    scores = np.minimum(similarities.max(axis=1, initial=0.0), 1.0)
    return pa.StructArray.from_arrays(
        [pa.array(labels), scores, norms], ["lang_pred", "score", "length"]
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed trigrams and their text indices. Non-letter runs become one separator."""
    code_points, offsets = normalize_code_points(texts, str.isalpha)
    keep_mask = code_points != GAP
    keep_mask[1:] |= code_points[:-1] != GAP
    keep_mask[offsets[:-1]] = True
    letters = code_points[keep_mask].astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    is_same_text = text_indices[:-2] == text_indices[2:]
    return trigrams[is_same_text], text_indices[2:][is_same_text]


def _bundle_trigrams(
    trigrams: np.ndarray, group_ids: np.ndarray, count: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors into `count` groups, encoding each distinct trigram only once."""
    encoded = pa.array(trigrams).dictionary_encode()
    unique_trigrams = encoded.dictionary.to_numpy()
    flat_indices = encoded.indices.to_numpy().astype(np.int64) * count + group_ids
    flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
    sums = np.zeros((count, dimensions))
    for start in range(0, len(unique_trigrams), _TILE_NGRAMS):
        vectors = _bind_trigrams(
            unique_trigrams[start : start + _TILE_NGRAMS], dimensions
        )
        tile = slice(
            *np.searchsorted(
                flat_indices, [start * count, (start + len(vectors)) * count]
            )
        )
        counts = np.zeros((len(vectors), count), np.float32)
        counts.ravel()[flat_indices[tile] - start * count] = frequencies[tile]
        sums += counts.T @ vectors
    return sums


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    positions = np.arange(_NGRAM_SIZE)[:, None]
    code_points = trigrams >> positions * _LETTER_BITS & 2**_LETTER_BITS - 1
    letters, inverse = np.unique(code_points, return_inverse=True)
    vectors = letter_vectors(letters, dimensions)
    trigram_vectors = np.ones((len(trigrams), dimensions), np.int8)
    for position, letter_indices in enumerate(inverse.reshape(code_points.shape)):
        trigram_vectors *= np.roll(vectors, position, axis=1)[letter_indices]
    return trigram_vectors.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit norm. Zero vectors are left unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
