"""Quality scoring by likelihood under a corpus language model, to rank prose above noise."""

import hashlib
import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from postbag.llm.context_tree import BOUNDARY, learn_code_lengths
from postbag.llm.features import (
    MAX_BROADCAST_FEATURES,
    FeatureWeights,
    count_features,
    sum_weights,
)
from postbag.llm.tasks import lengths_to_offsets
from postbag.sources.scratch import materialize

_MAX_PLAIN_WORD_LENGTH = 64


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    depth: int = 4,
    broadcast_features: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Score every row with models trained on the rows where `learn_from` is true.

    Returns `doc_id`, `held_out` (excluded from training) and, for the ASCII-lowercased text:

    - `score`: log10 probability, including the end-of-text marker, under context-tree weighting
      with `depth` bytes of context. `bits_per_byte` is the equivalent code length per byte,
      counting the marker as one byte.
    - `base_score`: baseline log10 probability under a unigram model with add-one smoothing.
      `n_tokens` counts the words split on ASCII whitespace plus the marker, and `n_known` counts
      those seen in training. `train_tokens` is the total number of training tokens.

    A null or empty text consists of the marker alone. With no training data, each byte costs eight
    bits. Duplicate rows and rows with null ids are trained on and scored like any other. Other
    columns are not read, and empty input produces empty output.
    """
    is_train = coalesce(learn_from, lit(False))
    word_counts_df = materialize(count_features(docs, is_train, _words, "binary"))
    train_count = col("learned")
    total_words, vocab_size = word_counts_df.agg(
        F.sum(train_count), count_if(train_count > 0)
    ).first()
    num_train_docs = docs.filter(is_train).count()
    train_tokens = (total_words or 0) + num_train_docs
    end_marker_seen = min(num_train_docs, 1)
    word_weights_df = word_counts_df.select(
        "feature",
        "seen",
        log10(train_count + 1).alias("log_count"),
        (train_count > 0).cast("double").alias("known"),
    )
    models = {
        "tree": learn_code_lengths(docs, is_train, depth),
        "words": FeatureWeights(_words, word_weights_df),
    }
    sums_df = sum_weights(
        docs, models, ["doc_id", (~is_train).alias("held_out")], broadcast_features
    )

    num_tokens = col("words.features") + 1
    log_denominator = math.log10(train_tokens + vocab_size + end_marker_seen + 1)
    return sums_df.select(
        "doc_id",
        "held_out",
        num_tokens.alias("n_tokens"),
        (col("words.known").cast("bigint") + end_marker_seen).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("words.log_count")
            + math.log10(num_train_docs + 1)
            - num_tokens * log_denominator
        ).alias("base_score"),
        (col("tree.bits") * -math.log10(2)).alias("score"),
        (col("tree.bits") / col("tree.features")).alias("bits_per_byte"),
    )


def _words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into lowercase words, hashing very long words to keep table rows small."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    lengths = pc.binary_length(words).to_numpy()
    if (is_long := lengths > _MAX_PLAIN_WORD_LENGTH).any():
        digests = [
            BOUNDARY + hashlib.sha256(w).digest()
            for w in words.filter(is_long).to_pylist()
        ]
        words = pc.replace_with_mask(
            words, pa.array(is_long), pa.array(digests, pa.binary())
        )
    non_empty_cumsum = lengths_to_offsets(lengths > 0)
    offsets = non_empty_cumsum[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return pa.LargeListArray.from_arrays(offsets, words.filter(lengths > 0))
