"""Count features across a corpus and sum per-feature weights for each text.

A table of words or byte sequences grows with the corpus, and its most frequent entries occur in
nearly every text. To avoid join skew, a bounded number of the most frequent entries is broadcast,
and the long tail, which has no hot keys, is joined. The cutoff does not affect the result.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from postbag.llm.tasks import map_texts, lengths_to_offsets, map_text_partitions
from postbag.sources.scratch import materialize

MAX_BROADCAST_FEATURES = 2**19

_MERGE_THRESHOLD_ROWS = 2**19

# Returns a list of features for each text. Each feature must have a bounded size.
FeatureExtractor = Callable[[pa.Array], pa.LargeListArray]


@dataclass(frozen=True)
class FeatureWeights:
    """A materialized `table` of each `feature`, its corpus count `seen`, and its weight columns."""

    extract: FeatureExtractor
    table: DataFrame

    @property
    def columns(self) -> list[str]:
        """The names of the weight columns."""
        return [name for name in self.table.columns if name not in ("feature", "seen")]


def count_features(
    docs: DataFrame, train_filter: Column, extract: FeatureExtractor, dtype: str
) -> DataFrame:
    """Count each `feature` in all rows (`seen`) and in the training rows (`learned`).

    Training rows are those where `train_filter` is true. `dtype` is the SQL type of a feature.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(_count_batch(extract(batch["text"]), batch["learn"]))
            if sum(map(len, buffer)) > _MERGE_THRESHOLD_ROWS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MERGE_THRESHOLD_ROWS * 2 // 3:
                    yield from buffer.pop().to_batches(2**16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(2**16)

    is_train = coalesce(train_filter, lit(False)).alias("learn")
    partial_counts = map_text_partitions(
        docs,
        count_partition,
        f"feature {dtype}, seen bigint, learned bigint",
        [is_train],
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("seen", "learned"))
    )


def sum_weights(
    docs: DataFrame,
    models: Mapping[str, FeatureWeights],
    passthrough_cols: Sequence[Column | str],
    broadcast_features: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Return one row per input row, with `passthrough_cols` and a struct for each model.

    Each struct holds the text's feature count, `features`, and the sum of each weight column.
    """
    sc = docs.sparkSession.sparkContext
    lookups = [
        (model.extract, sc.broadcast(_get_top_features(model, broadcast_features)))
        for model in models.values()
    ]

    def sum_frequent(texts: pa.Array) -> list[pa.Array]:
        return [
            _sum_frequent_weights(extract(texts), frequent_bc.value)
            for extract, frequent_bc in lookups
        ]

    schema = ", ".join(
        f"{name} {_partial_sums_schema(model)}" for name, model in models.items()
    )
    partial_sums = map_texts(docs, sum_frequent, schema, passthrough_cols)
    # Materialize so that the generated row ids stay stable across reads.
    indexed = result = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    for name, model in models.items():
        rare_sums = (
            indexed.select("row", explode(f"{name}.rare").alias("feature"))
            .join(model.table, "feature")
            .groupBy("row")
            .agg(struct(*(F.sum(w).alias(w) for w in model.columns)).alias("rest"))
        )
        totals = (
            (col(f"{name}.{w}") + coalesce(f"rest.{w}", lit(0))).alias(w)
            for w in model.columns
        )
        totals_struct = struct(f"{name}.features", *totals)
        result = (
            result.join(rare_sums, "row", "left")
            .withColumn(name, totals_struct)
            .drop("rest")
        )
    return result.drop("row")


def _count_batch(features: pa.LargeListArray, is_train: pa.Array) -> pa.Table:
    encoded = features.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    is_held_out = np.repeat(~np.asarray(is_train), features.value_lengths().to_numpy())
    counts = np.bincount(codes, minlength=num_distinct)
    train_counts = counts - np.bincount(codes[is_held_out], minlength=num_distinct)
    return pa.table(
        {"feature": encoded.dictionary, "seen": counts, "learned": train_counts}
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by("feature", use_threads=False)
    merged = groups.aggregate([("seen", "sum"), ("learned", "sum")])
    return merged.select(["feature", "seen_sum", "learned_sum"]).rename_columns(
        tables[0].column_names
    )


def _get_top_features(model: FeatureWeights, limit: int) -> pa.Table:
    """Return up to `limit` most frequent features, using a count histogram to avoid a full sort."""
    count_bin = floor(4 * log2("seen"))
    num_selected, min_bin = 0, float("inf")
    for bin_id, bin_size in sorted(
        model.table.groupBy(count_bin).count().collect(), reverse=True
    ):
        if num_selected + bin_size > limit:
            break
        num_selected = num_selected + bin_size
        min_bin = bin_id
    return (
        model.table.filter(count_bin >= min_bin)
        .select("feature", *model.columns)
        .toArrow()
    )


def _partial_sums_schema(model: FeatureWeights) -> str:
    sum_fields = ", ".join(f"{name}: double" for name in model.columns)
    dtype = model.table.schema["feature"].dataType.simpleString()
    return f"struct<features: bigint, rare: array<{dtype}>, {sum_fields}>"


def _sum_frequent_weights(
    features: pa.LargeListArray, frequent: pa.Table
) -> pa.StructArray:
    """Sum the weights of each text's frequent features, and list the remaining ones in `rare`."""
    flat = features.flatten()
    lengths = features.value_lengths().to_numpy()
    encoded = flat.dictionary_encode()
    # Build the hash table on the batch's distinct features, which are by far the smaller side.
    codes = pc.index_in(
        frequent["feature"].cast(flat.type), value_set=encoded.dictionary
    )
    code_to_index = np.full(len(encoded.dictionary), -1, np.int32)
    code_to_index[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
    indices = code_to_index.take(encoded.indices.to_numpy())
    offsets = lengths_to_offsets(lengths)
    missing = np.flatnonzero(indices < 0)
    fields = {
        "features": lengths,
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(missing, offsets), flat.take(missing)
        ),
    }
    for name in frequent.column_names[1:]:
        weights = np.append(frequent[name].to_numpy(), 0.0).take(indices)
        fields[name] = np.zeros(len(lengths))
        fields[name][lengths > 0] = np.add.reduceat(weights, offsets[:-1][lengths > 0])
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
