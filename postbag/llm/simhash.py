"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed pivot fingerprints. By the triangle
inequality, the difference in any coordinate is a lower bound on the distance between two
fingerprints. Pairs with a bound above `max_distance` are pruned, and the rest are verified.

A table too large for one task is first partitioned into overlapping cells without losing a match:
two matching fingerprints agree on at least one of `max_distance + 1` disjoint blocks of bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from postbag.llm.components import (
    STAR_EDGES_SCHEMA,
    connected_components,
    contract_to_stars,
)
from postbag.llm.selection import drop_documents, deduplicate_documents
from postbag.llm.tasks import map_buckets, map_texts
from postbag.operators.slices import lookup_join, sliced_join
from postbag.sources.scratch import Scratch, materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_ROWS_PER_TASK = 500_000
_CONTRACTION_THRESHOLD_EDGES = 2**21


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit SimHash `fingerprint` as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with fewer than `shingle_words`
    words is a single shingle, and a text that is null or has no words gets fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                (_compute_simhash(text, shingle_words) for text in contents), pa.int64()
            )
        ]

    return map_texts(docs_df, hash_batch, "fingerprint bigint")


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, **options: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its component.

    `options` are passed to `group_fingerprints`. Null and empty texts share a fingerprint, and
    therefore a connected component. Duplicate rows are preserved. A row with a null id is matched
    like any other, but never supplies the component id. Other columns are not read, and empty input
    returns no rows.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs_df, shingle_words)), **options
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 3, pivots: int = 32, cell_rows: int = 1024
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    Fingerprints match if their Hamming distance is at most `max_distance`. `pivots` and `cell_rows`
    affect only performance, not the result. Fingerprints are deduplicated before the search.
    """
    if not 0 <= max_distance < 64 or cell_rows < 2**max_distance or pivots < 1:
        raise ValueError(
            "need a pivot, a distance below 64, and cells of 2**distance rows or more"
        )

    def build_edges(members: pa.Table) -> pa.Table:
        return _build_cell_edges(members, max_distance, generate_pivots(pivots))

    with Scratch(df.sparkSession) as scratch:
        distinct_df = scratch.keep(
            df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        cells_df = _partition_into_cells(
            distinct_df.select("fingerprint"), max_distance, cell_rows, scratch
        )
        roots_df = connected_components(
            map_buckets(
                cells_df, ["cell"], build_edges, STAR_EDGES_SCHEMA, _ROWS_PER_TASK
            )
        )
        with_root_df = scratch.keep(
            distinct_df.join(
                roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
            ).withColumn("root", coalesce("root", "fingerprint"))
        )
        labels_df = with_root_df.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        labelled_df = sliced_join(
            with_root_df, labels_df, ["root"], spread_by="fingerprint"
        )
        components_df = materialize(labelled_df.select("fingerprint", "component_id"))
    grouped_df = sliced_join(df, components_df, ["fingerprint"], spread_by="doc_id")
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each group unchanged.

    Rows with the same id and text are deduplicated. Other rows that share an id are all dropped if
    any of them is. Removal is by id, so rows with a null id are retained.
    """
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words, max_distance=max_distance
    )
    duplicates_df = groups_df.filter(col("doc_id") != col("component_id"))
    return deduplicate_documents(drop_documents(docs_df, duplicates_df))


def generate_pivots(num_pivots: int) -> np.ndarray:
    """Generate deterministic pseudo-random pivots, which suffice as fingerprints are hashes."""
    return np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(num_pivots)], np.uint64
    )


def iter_candidate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int, pivots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprint pairs that share a cell and pass the pivot distance filter.

    Rows are sorted by distance to the first pivot, so each is compared only with subsequent rows
    within `max_distance` on that coordinate.
    """
    dists = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)
    order = np.lexsort([dists[:, 0], cells])
    cells, fingerprints, dists = cells[order], fingerprints[order], dists[order]
    first_dists = dists[:, 0].copy()
    rows = np.arange(len(fingerprints))
    for gap in count(1):
        rows = rows[rows + gap < len(fingerprints)]
        in_range = first_dists[rows + gap] - first_dists[rows] <= max_distance
        rows = rows[in_range & (cells[rows + gap] == cells[rows])]
        if not len(rows):
            return
        candidates = rows[
            np.abs(dists[rows + gap] - dists[rows]).max(axis=1) <= max_distance
        ]
        yield fingerprints[candidates], fingerprints[candidates + gap]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _partition_into_cells(
    df: DataFrame, max_distance: int, cell_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign distinct fingerprints to cells of at most `cell_rows`, so matching pairs share a cell.

    A cell holds all fingerprints that agree on its `fixed` bits. Oversized cells are split again on
    the bits that vary within them, so dense clusters of near duplicates get finer partitions.
    """
    cell_id = xxhash64("fixed", expr("fingerprint & fixed")).alias("cell")
    pending_df = df.selectExpr("fingerprint", "0L as fixed", "-1L as varying")
    finished_dfs = []
    for level in count():
        masks = (
            _split_mask(col("varying"), max_distance + 1)
            if level
            else _block_masks(max_distance)
        )
        split_df = (
            pending_df.select("fingerprint", "fixed", explode(masks).alias("share"))
            .selectExpr("fingerprint", "fixed | share as fixed")
            .select("*", cell_id)
        )
        # Deduplicate, since different split paths can produce the same cell.
        members_df = scratch.keep(split_df.distinct()) if level else split_df
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        sizes_df = members_df.groupBy("cell").agg(
            varying_bits, F.count("*").alias("size")
        )
        oversized_df = scratch.keep(
            sizes_df.filter(col("size") > cell_rows).drop("size")
        )
        if oversized_df.count() == 0:
            return reduce(
                DataFrame.union, finished_dfs, members_df.select("cell", "fingerprint")
            )
        joined_df = lookup_join(
            members_df, oversized_df, ["cell"], spread_by="fingerprint", how="left"
        )
        finished_dfs.append(
            joined_df.filter(isnull("varying")).select("cell", "fingerprint")
        )
        pending_df = joined_df.filter(isnotnull("varying"))


def _block_masks(max_distance: int) -> Column:
    """Return the masks that `_split_mask` would produce for all 64 bits, as a literal array."""
    num_blocks = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `num_blocks` masks."""
    single_bits = lit(np.left_shift(1, np.arange(64)))
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(num_blocks))), build_block_mask)


def _build_cell_edges(
    members: pa.Table, max_distance: int, pivots: np.ndarray
) -> pa.Table:
    """Verify candidate pairs and return the matches as star edges to avoid emitting all pairs."""
    cells = members["cell"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    edges = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for left, right in iter_candidate_pairs(cells, fingerprints, max_distance, pivots):
        is_match = np.bitwise_count(left ^ right) <= max_distance
        edges.append(np.stack([left[is_match], right[is_match]]).view(np.int64))
        num_pending += is_match.sum()
        if num_pending > _CONTRACTION_THRESHOLD_EDGES:
            edges = [np.stack(contract_to_stars(*np.hstack(edges)).columns)]
            num_pending = 0
    return contract_to_stars(*np.hstack(edges))
