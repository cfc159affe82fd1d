"""Detect exact and fuzzy matches of benchmark items in training documents.

1. Each whole item is one *part*. Items over 64 words are also split into overlapping 64-word parts.
2. The corpus frequency of every n-gram in the parts is counted, and each part's rarest n-grams
   become its seeds. There are a few more seeds than the edits allowed by the threshold can destroy,
   so no match is missed, and they are spread so that every long excerpt contains several.
3. Document passages are joined to parts on the seeds. A passage that contains enough of a part's
   seeds is aligned with it using Smith-Waterman.

The corpus is scanned twice for each block of parts, and never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from postbag.functions.integers import quotient
from postbag.llm.alignment import (
    MATCH,
    align,
    max_ngrams_lost_per_point,
    longest_common_run_lengths,
)
from postbag.llm.selection import drop_documents
from postbag.llm.tasks import (
    map_texts,
    lengths_to_offsets,
    batch_by_weight,
    map_text_partitions,
)
from postbag.llm.words import KeySet, Words, hash_ngrams
from postbag.sources.scratch import materialize

_WORDS_PER_PART = 64
# In words: shorter items are indistinguishable from common phrases, and a match must score at least
# as much as an exact match of the minimum length.
_SHORTEST_ITEM, _SHORTEST_MATCH = 4, 8
_MIN_SEEDS_PER_MATCH = 3

_HIT_BATCH_SIZE = 2**20
_ALIGNMENT_BATCH_SIZE = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    excerpt_words: int = 13,
    seed_words: int = 2,
    block_parts: int = 32_768,
) -> DataFrame:
    """Return one row per `doc_id` and benchmark `item_id` that it fully or partially contains.

    Words are case-insensitive alphanumeric runs. A matched word scores 2, a substitution -1, and an
    insertion or deletion -2. `similarity` is the best `score` as a fraction of the exact-match
    score, and must reach `min_similarity`: at 0.5, a third of the words may be substituted, or half
    truncated. The score must also reach that of eight matched words, or of all words of a shorter
    item. A verbatim excerpt of `excerpt_words` words matches regardless of score. `span_start` and
    `span_end` are the character offsets of the aligned passage, end exclusive.

    Items over 64 words are matched both whole and as 64-word parts with a stride of 32. If only
    parts match, the row describes the best of them.

    With the defaults, there are no false negatives. Longer seeds are cheaper for large benchmarks,
    but miss matches in which no seed is intact. About `block_parts` parts are broadcast at a time,
    with long parts counted once per 64 words.

    Null or empty texts and items under four words never match. Rows that share an id, including
    null, are deduplicated to their best match, with ties going to the earliest. Other columns are
    ignored, and the result is empty if either input is.
    """
    if not 0 < min_similarity <= 1 or not 1 <= seed_words <= _SHORTEST_ITEM:
        raise ValueError(
            f"need a similarity in (0, 1] and seeds of 1 to {_SHORTEST_ITEM} words"
        )
    if not _SHORTEST_MATCH <= excerpt_words <= _WORDS_PER_PART // 2:
        raise ValueError(
            f"need excerpts of {_SHORTEST_MATCH} to {_WORDS_PER_PART // 2} words"
        )
    parts = materialize(_parts(benchmark, min_similarity, excerpt_words, seed_words))
    total_width = parts.agg(F.sum("width")).first()[0] or 0
    num_blocks = max(math.ceil(total_width / _WORDS_PER_PART / block_parts), 1)
    matches = (
        _find_matches(
            docs,
            parts.filter(pmod(xxhash64("part"), lit(num_blocks)) == block),
            seed_words,
        )
        for block in range(num_blocks)
    )
    match = struct("similarity", "score", "span_start", "span_end")
    sort_key = struct("whole", "similarity", "score", -col("span_end"), "span_start")
    groups = reduce(DataFrame.union, matches).groupBy("doc_id", "item_id")
    return groups.agg(max_by(match, sort_key).alias("best")).select(
        "doc_id", "item_id", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged.

    Rows that share an id are all dropped if any is contaminated. Rows with a null id cannot be
    distinguished, so they are treated as sharing one id.
    """
    flagged_ids = materialize(
        find_contamination(docs, benchmark, **options).select("doc_id")
    )
    if flagged_ids.filter(isnull("doc_id")).count():
        docs = docs.filter(isnotnull("doc_id"))
    return drop_documents(docs, flagged_ids)


def _parts(
    benchmark: DataFrame, min_similarity: float, excerpt_words: int, seed_words: int
) -> DataFrame:
    """Split benchmark items into parts, with their word and n-gram hashes as `words` and `grams`.

    `needs` is the minimum score, and `may_break` is the most n-grams a match's edits can destroy.
    `width` is the part length, rounded up so that parts of similar length can be aligned together.
    """

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        hash_arrays = (words.hashes, hash_ngrams(words.hashes, seed_words))
        return [
            pa.ListArray.from_arrays(words.offsets, hashes) for hashes in hash_arrays
        ]

    items = map_texts(
        benchmark, hash_texts, "words array<bigint>, grams array<bigint>", ["item_id"]
    )
    size = F.size("words")
    stride = _WORDS_PER_PART // 2
    last_start = greatest(size - _WORDS_PER_PART, lit(0))
    starts = array_union(sequence(lit(0), last_start, lit(stride)), array(last_start))
    windows = transform(
        starts, lambda start: array(start, least(size, lit(_WORDS_PER_PART)))
    )
    spans = array_union(windows, array(array(lit(0), size)))
    start, length = col("span")[0], col("span")[1]
    # Excerpts of a long item are detected through its shorter parts.
    excerpt_length = when(length > _WORDS_PER_PART, length).otherwise(excerpt_words)
    min_score = greatest(
        ceil(min_similarity * MATCH * length),
        MATCH * least(length, lit(_SHORTEST_MATCH)),
    )
    max_lost_ngrams = (MATCH * length - min_score) * max_ngrams_lost_per_point(
        seed_words
    )
    return (
        items.filter(size >= _SHORTEST_ITEM)
        .withColumn("span", explode(spans))
        .select(
            "item_id",
            F.slice("words", start + 1, length).alias("words"),
            F.slice("grams", start + 1, length - seed_words + 1).alias("grams"),
            (length == size).alias("whole"),
            (ceil(length / _WORDS_PER_PART) * _WORDS_PER_PART).alias("width"),
            excerpt_length.alias("excerpt"),
            min_score.alias("needs"),
            floor(max_lost_ngrams + 1e-9).alias("may_break"),
        )
        .distinct()
        .withColumn("part", monotonically_increasing_id())
    )


def _find_matches(docs: DataFrame, parts: DataFrame, seed_words: int) -> DataFrame:
    """Return all alignments between passages and one block of parts that meet the thresholds."""
    block = _with_seeds(parts, _count_ngrams(docs, parts, seed_words)).toArrow()
    index_bc = docs.sparkSession.sparkContext.broadcast(_SeedIndex(block))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_bc.value
        for batch in batches:
            words = Words.of(batch["text"])
            for text_idx, part_idx, starts in index.candidates(words, seed_words):
                yield index.verify(words, text_idx, part_idx, starts, batch["doc_id"])

    id_fields = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(parts.dtypes)['item_id']}"
    )
    schema = (
        f"{id_fields}, similarity double, score int, span_start bigint, span_end bigint"
    )
    return map_text_partitions(
        docs, match_partition, f"{schema}, whole boolean", ["doc_id"]
    )


def _count_ngrams(docs: DataFrame, parts: DataFrame, seed_words: int) -> DataFrame:
    """Count the occurrences of each of the parts' n-grams across all documents."""
    ngrams = parts.select(explode("grams")).toArrow()[0].to_numpy()
    ngram_set_bc = docs.sparkSession.sparkContext.broadcast(KeySet(ngrams))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_set = ngram_set_bc.value
        counts = np.zeros(len(ngram_set.keys), np.int64)
        for batch in batches:
            _, ngram_idx = Words.of(batch["text"]).find_grams(ngram_set, seed_words)
            np.add.at(counts, ngram_idx, 1)
        yield pa.record_batch(
            {"gram": ngram_set.keys[counts > 0], "times": counts[counts > 0]}
        )

    partial_counts = map_text_partitions(
        docs, count_partition, "gram bigint, times bigint"
    )
    return partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))


def _with_seeds(parts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add `seeds` (a part's rarest n-grams and positions) and `keeps` (minimum seeds per match)."""
    min_intact = greatest(F.size("grams") - col("may_break"), lit(1))
    # Long passages contain a few seeds by chance, so long parts get more seeds and require more.
    long_part_min_seeds = when(col("width") > _WORDS_PER_PART, quotient(min_intact, 2))
    min_seeds = least(
        min_intact, greatest(long_part_min_seeds, lit(_MIN_SEEDS_PER_MATCH))
    )
    parts = parts.withColumn("keeps", min_seeds)
    rarest_first = [asc_nulls_first("times"), "place"]
    # Size the segments so that an excerpt spans one full segment for each required seed.
    excerpt_ngrams = col("excerpt") - (F.size("words") - F.size("grams"))
    segment_size = quotient(excerpt_ngrams + 1, _MIN_SEEDS_PER_MATCH + 1).alias(
        "stretch_grams"
    )
    segment = quotient("place", col("stretch_grams"))
    part_rank = row_number().over(Window.partitionBy("part").orderBy(*rarest_first))
    segment_rank = row_number().over(
        Window.partitionBy("part", segment).orderBy(*rarest_first)
    )
    is_seed = (part_rank <= col("may_break") + col("keeps")) | (segment_rank == 1)
    # Both broadcast tables have at most one entry per word of the block.
    seeds = (
        parts.select("*", segment_size, posexplode("grams").alias("place", "gram"))
        .join(broadcast(frequencies), "gram", "left")
        .withColumn("is_seed", is_seed)
        .filter("is_seed")
        .groupBy("part")
        .agg(collect_list(struct("gram", "place")).alias("seeds"))
    )
    seeded = parts.join(broadcast(seeds), "part")
    return seeded.select(
        "item_id", "words", "whole", "width", "needs", "excerpt", "seeds", "keeps"
    )


class _SeedIndex:
    """Inverted index over a block of parts, mapping each seed to its parts and positions."""

    def __init__(self, block: pa.Table):
        self._item_ids = block["item_id"].combine_chunks()
        self._needs = block["needs"].to_numpy()
        self._keeps = block["keeps"].to_numpy()
        self._excerpts = block["excerpt"].to_numpy()
        self._widths = block["width"].to_numpy()
        self._whole = block["whole"].to_numpy()
        words = block["words"].combine_chunks()
        seeds = block["seeds"].combine_chunks()
        self._lengths = words.value_lengths().to_numpy()
        self._words, self._first_words = words.flatten().to_numpy(), lengths_to_offsets(
            self._lengths
        )

        ngrams, positions = (field.to_numpy() for field in seeds.flatten().flatten())
        order = np.argsort(ngrams)
        self._seeds = KeySet(ngrams)
        self._offsets = np.append(
            np.searchsorted(ngrams[order], self._seeds.keys), len(ngrams)
        )
        self._parts = seeds.value_parent_indices().to_numpy()[order]
        self._places = positions[order]

    def candidates(self, words: Words, seed_words: int) -> Iterator[np.ndarray]:
        """Yield batches of candidate passages as text indices, part indices and word offsets."""
        positions, seeds = words.find_grams(self._seeds, seed_words)
        text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        fan_out = self._offsets[seeds + 1] - self._offsets[seeds]
        for rows in batch_by_weight(
            np.bincount(text_idx, fan_out).astype(np.int64), _HIT_BATCH_SIZE
        ):
            hits = slice(*np.searchsorted(text_idx, [rows.start, rows.stop]))
            text_positions = positions[hits] - words.offsets[text_idx[hits]]
            passages = self._passages(
                text_idx[hits], text_positions, seeds[hits], fan_out[hits]
            )
            widths = self._widths[passages[1]]
            for width in np.unique(widths):
                width_group = passages[:, widths == width]
                batch_size = max(_ALIGNMENT_BATCH_SIZE * _WORDS_PER_PART // width, 1)
                for start in range(0, width_group.shape[1], batch_size):
                    yield width_group[:, start : start + batch_size]

    def verify(
        self,
        words: Words,
        text_idx: np.ndarray,
        part_idx: np.ndarray,
        starts: np.ndarray,
        doc_ids: pa.Array,
    ) -> pa.RecordBatch:
        """Align passages with their parts and return those meeting the score or excerpt minimum."""
        first_word = words.offsets[text_idx] + np.maximum(starts, 0)
        positions = first_word[:, None] + np.arange(3 * self._widths[part_idx].max())
        in_bounds = positions < words.offsets[text_idx + 1, None]
        passages = np.where(in_bounds, words.hashes.take(positions, mode="clip"), -1)
        part_positions = np.arange(self._lengths[part_idx].max())
        items = self._words.take(
            self._first_words[part_idx, None] + part_positions, mode="clip"
        )
        items[part_positions >= self._lengths[part_idx, None]] = 0
        scores, match_starts, match_ends = align(items, passages)
        is_match = scores >= self._needs[part_idx]
        maybe_excerpt = ~is_match & (scores >= MATCH * self._excerpts[part_idx])
        run_lengths = longest_common_run_lengths(
            items[maybe_excerpt], passages[maybe_excerpt]
        )
        is_match[maybe_excerpt] = run_lengths >= self._excerpts[part_idx[maybe_excerpt]]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(text_idx[is_match]),
                "item_id": self._item_ids.take(part_idx[is_match]),
                "similarity": (scores / (MATCH * self._lengths[part_idx]))[is_match],
                "score": scores[is_match],
                "span_start": words.starts[(first_word + match_starts)[is_match]],
                "span_end": words.ends[(first_word + match_ends - 1)[is_match]],
                "whole": self._whole[part_idx[is_match]],
            }
        )

    def _passages(
        self,
        text_idx: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
        fan_out: np.ndarray,
    ) -> np.ndarray:
        """Find passages where enough distinct seeds of a part fall in the same diagonal band.

        A hit's diagonal, the implied start of the part, is its text position minus the seed's
        position in the part. Within one match, gaps shift the diagonal by less than the part
        length, so all its hits fall in one of two overlapping bands.
        """
        hits = np.repeat(np.arange(len(seeds)), fan_out)
        postings = (
            np.arange(len(hits))
            + (self._offsets[seeds] - lengths_to_offsets(fan_out)[:-1])[hits]
        )
        part_idx = self._parts[postings]
        seed_positions = self._places[postings]
        widths = self._widths[part_idx]
        bands = (positions[hits] - seed_positions) // widths * widths
        # Count distinct seeds with 64-bit masks, using one bit per seed position.
        mask_idx, bit_idx = np.divmod(seed_positions, 64)
        keys = np.tile([mask_idx, text_idx[hits], part_idx, bands], 2)
        keys[3, len(hits) :] -= widths
        order = np.lexsort(keys)
        keys = keys[:, order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        seed_bits = np.tile(np.uint64(1) << bit_idx.astype(np.uint64), 2)[order]
        seeds_per_mask = np.bitwise_count(
            np.bitwise_or.reduceat(seed_bits, group_starts)
        )
        keys = keys[1:, group_starts]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        distinct_counts = np.add.reduceat(seeds_per_mask, group_starts, dtype=np.int64)
        return keys[
            :, group_starts[distinct_counts >= self._keeps[keys[1, group_starts]]]
        ]
