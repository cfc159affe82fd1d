"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, given the byte's earlier bits,
has a context tree: the root has an empty context, and each level conditions on one more preceding
byte. A node's weighted probability of its training bits is the mean of its Krichevsky-Trofimov (KT)
estimate and the product of its children's weighted probabilities. This gives a mixture over all
prunings of the tree. The next bit is predicted by mixing the estimates along its context path,
using their posterior weights.

The tree is determined by byte n-gram counts. An n-gram is a byte and its preceding bytes, packed
into one integer with the oldest byte least significant. Nodes are packed the same way, with the
earlier bits above the context, so dropping a node's lowest byte gives its parent. Subtrees below
two bytes of context are weighted in separate tasks, and the top two levels have at most 65,535
nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from postbag.llm.features import FeatureWeights, count_features
from postbag.llm.tasks import map_buckets, lengths_to_offsets
from postbag.sources.scratch import Scratch, materialize

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_NGRAMS_PER_TASK = 500_000
_NODES_SCHEMA = "node bigint, zeros double, ones double, log_children double"


def learn_code_lengths(
    docs: DataFrame, train_filter: Column, depth: int
) -> FeatureWeights:
    """Train a context tree and return the code length in `bits` of each n-gram's last byte.

    A subtree has at most `256**(depth - 1)` n-grams, regardless of corpus size or skew.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes")
    spark = docs.sparkSession
    extract = partial(byte_grams, depth=depth)
    subtree_key = (
        shiftright("feature", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    )

    def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
        parent_levels = [
            levels[-1].parents() for _, _, levels in _iter_subtrees(ngrams, depth)
        ]
        return pa.concat_tables(level.to_table() for level in parent_levels)

    def add_code_lengths(ngrams: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(ngrams))
        for leaves, bits, levels in _iter_subtrees(ngrams, depth):
            code_lengths -= np.log2(
                _predict([*levels, *top_levels_bc.value], leaves, bits)
            )
        return ngrams.select(["feature", "seen"]).append_column(
            "bits", pa.array(code_lengths)
        )

    with Scratch(spark) as scratch:
        counts = scratch.keep(count_features(docs, train_filter, extract, "bigint"))
        partial_sums = map_buckets(
            counts, [subtree_key], aggregate_subtrees, _NODES_SCHEMA, _NGRAMS_PER_TASK
        )
        node_totals = (
            partial_sums.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
        )
        level_one = _Level.gather(
            *(column.to_numpy() for column in node_totals.columns)
        )
        top_levels_bc = spark.sparkContext.broadcast([level_one, level_one.parents()])
        schema = "feature bigint, seen bigint, bits double"
        weights = map_buckets(
            counts, [subtree_key], add_code_lengths, schema, _NGRAMS_PER_TASK
        )
        return FeatureWeights(extract, materialize(weights))


def byte_grams(texts: pa.Array, depth: int) -> pa.LargeListArray:
    """Return one packed n-gram per byte of each ASCII-lowercased text, plus one for end of text."""
    lowered = pc.ascii_lower(texts).cast(pa.large_binary())
    padding = BOUNDARY * depth
    padded = padding + padding.join(lowered.to_pylist()) + BOUNDARY * 8
    lengths = pc.binary_length(lowered).to_numpy() + 1
    starts = lengths_to_offsets(lengths - 1 + depth)
    windows = np.ndarray(len(padded) - 7, dtype="<i8", buffer=padded, strides=1)
    ngrams = np.concatenate(
        [windows[start : start + n] for start, n in zip(starts, lengths)]
    )
    ngrams &= 256 ** (depth + 1) - 1
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ngrams)


@dataclass
class _Level:
    """Sorted nodes at one depth, with their training bit counts. Leaves have no `log_children`."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None = None

    @classmethod
    def gather(cls, nodes: np.ndarray, *values: np.ndarray) -> "_Level":
        """Build a level by grouping by node and summing each value array."""
        distinct, inverse = np.unique(nodes, return_inverse=True)
        return cls(
            distinct, *(np.bincount(inverse, value, len(distinct)) for value in values)
        )

    @cached_property
    def log_estimate(self) -> np.ndarray:
        """The Krichevsky-Trofimov log probability of each node's training bits."""
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        )

    @cached_property
    def log_weighted(self) -> np.ndarray:
        """The log of the mean of each node's KT estimate and its children's joint probability."""
        if self.log_children is None:
            return self.log_estimate
        return np.logaddexp(self.log_estimate, self.log_children) - math.log(2)

    def parents(self) -> "_Level":
        """Aggregate these nodes into the parent level. Sums are partial if siblings are missing."""
        return self.gather(self.nodes >> 8, self.zeros, self.ones, self.log_weighted)

    def to_table(self) -> pa.Table:
        """Convert to an Arrow table with one row per node."""
        columns = [self.nodes, self.zeros, self.ones, self.log_children]
        return pa.table(columns, names=["node", "zeros", "ones", "log_children"])


def _iter_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each bit position, yield the n-grams' leaves and bit values, and the levels bottom-up."""
    packed = ngrams["feature"].to_numpy()
    train_counts = ngrams["learned"].to_numpy()
    # A leading sentinel 1 distinguishes bit prefixes that differ only in length.
    symbols = packed >> 8 * depth | 256
    contexts = packed % 256**depth
    for shift in range(8):
        bits = symbols >> shift & 1
        leaves = (symbols >> shift + 1) << 8 * depth | contexts
        levels = [_Level.gather(leaves, train_counts * (1 - bits), train_counts * bits)]
        while len(levels) <= depth - _SUBTREE_DEPTH:
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _predict(levels: list[_Level], nodes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the probability of each bit, mixing KT estimates from its leaf up to the root."""
    mixture = None
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        kt_estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if mixture is None:
            mixture = kt_estimate
        else:
            weight = np.exp(-np.logaddexp(0, level.log_children - level.log_estimate))[
                indices
            ]
            mixture = weight * kt_estimate + (1 - weight) * mixture
        nodes = nodes >> 8
    return mixture


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values, pa.float64()).dictionary_encode()
    lookup = np.fromiter(map(math.lgamma, encoded.dictionary.to_numpy()), float)
    return lookup[encoded.indices.to_numpy()]
