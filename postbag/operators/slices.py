"""Window functions and joins that stay parallel under key skew.

A window partitioned by entity, account or producer sends all rows for a key to one task. `Slices`
range-partitions each hot key into contiguous slices by the window's ordering columns. The window
runs within each slice, and a one-row summary per slice carries the running value across slice
boundaries. Other keys are not split. Boundaries come from a sample and affect only partitioning:
the result is exact regardless of where they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postbag.functions import bitsets
from postbag.functions.evaluation import evaluate_once
from postbag.session import can_broadcast, get_shuffle_partitions
from postbag.sources.scratch import materialize, row_count

MIN_SLICE_ROWS_KEY = "spark.postbag.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_BITMAP_WORDS = 2**20

# Arguments: value, partition columns, ordering columns.
_WindowFunction = Callable[[Column | str, list[str], list[str]], Column]


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged.

    `inside` evaluates the function within one slice. `summarise` aggregates a slice's values, given
    their sort positions. `across` uses those summaries to compute the value carried into each slice
    from the others. `combine` merges the within-slice result with the carried value.
    """

    value: Column | str
    inside: _WindowFunction
    summarise: Callable[[Column | str, Column], Column]
    across: _WindowFunction
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split hot keys into slices.

    `positions` is a flat array of all boundaries. `hot_keys` holds each key's offset (`_first_cut`)
    and length (`_cut_count`) in that array. With one array per key, a join would copy the array
    into every row.
    """

    hot_keys: DataFrame
    positions: Column
    most_per_key: int


class Slices:
    """Range partitioner for hot keys. Eagerly counts `like` and samples its `keys` and `order`.

    `like` only needs a distribution similar to that of the rows processed later, so a raw input
    that is cheap to scan can stand in for its cleaned version. Rows that tie on `order` go to the
    same slice, so `order` should be unique within a key. Scans do not split null keys.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._like = like
        self._keys = list(keys)
        self._order = list(order)
        self.row_count = row_count(like)
        self._cuts = self._find_cuts()

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add a column for each scan, computed over each key's rows in order.

        If there are hot keys, `rows` is read twice, so it is materialized first unless it is the
        sampled DataFrame. Pass only the required columns. The result keeps the `_slice` column for
        reuse in a subsequent scan or join.
        """
        if self._cuts and rows is not self._like:
            rows = materialize(rows)
        rows = self._tag(rows)
        slice_keys = [*self._keys, _SLICE_COLUMN]
        windowed = rows.withColumns(
            {
                name: scan.inside(scan.value, slice_keys, self._order)
                for name, scan in scans.items()
            }
        )
        if not self._cuts:
            return windowed

        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        combined = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        # The rows are already partitioned and sorted by the join keys, so they are not reshuffled.
        joined = windowed.join(self._carries(rows, carry_scans), slice_keys, "left")
        return joined.withColumns(combined).drop(*carry_scans)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with one row per key, replicating it to each slice of a hot key.

        `how` is "inner", "left", "left_semi" or "left_anti". The result keeps `_slice`.
        """
        if not self._cuts:
            return self._tag(rows).join(lookup, self._keys, how)
        slice_ids = sequence(lit(0), coalesce("_cut_count", lit(0)))
        replicated_lookup = (
            lookup.join(self._cuts.hot_keys, self._keys, "left")
            .withColumn(_SLICE_COLUMN, explode(slice_ids))
            .drop("_first_cut", "_cut_count")
        )
        return self._tag(rows).join(
            replicated_lookup, [*self._keys, _SLICE_COLUMN], how
        )

    def scatter_nulls(self, rows: DataFrame) -> DataFrame:
        """Salt null-key rows before a final `join`. They never match, so any slice is valid."""
        if not self._cuts:
            return rows
        has_null_key = array_contains(array(*map(isnull, self._keys)), True)
        salted_slice = when(has_null_key, F.hash(*self._order)).otherwise(
            col(_SLICE_COLUMN)
        )
        return self._search_cuts(rows).withColumn(_SLICE_COLUMN, salted_slice)

    def _carries(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the values carried into each hot-key slice. Returns only a few rows per task."""
        sort_key = struct(*self._order)
        summaries = (
            rows.join(self._cuts.hot_keys, self._keys, "left_semi")
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *(
                    s.summarise(s.value, sort_key).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        return summaries.withColumns(
            {
                name: scan.across(name, self._keys, [_SLICE_COLUMN])
                for name, scan in scans.items()
            }
        )

    def _find_cuts(self) -> _SliceBoundaries | None:
        """Sample slice boundaries. Sample size and boundary count scale with tasks, not rows."""
        spark = self._like.sparkSession
        rows_per_slice = max(
            int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS))),
            self.row_count // (_SLICES_PER_TASK * get_shuffle_partitions(spark)),
        )
        if self.row_count <= rows_per_slice:
            return None
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        rank = row_number().over(Window.partitionBy(*self._keys).orderBy(*self._order))
        return _collect_boundaries(
            self._like.select(*self._keys, *self._order)
            .sample(stride / rows_per_slice, seed=0)
            .withColumn("_rank", rank)
            .filter(col("_rank") % stride == 0)
            .groupBy(*self._keys)
            .agg(sort_array(collect_set(struct(*self._order))).alias("_cuts"))
        )

    def _tag(self, rows: DataFrame) -> DataFrame:
        """Add the slice id column unless it is already present."""
        if _SLICE_COLUMN in rows.columns:
            return rows
        return (
            self._search_cuts(rows)
            if self._cuts
            else rows.withColumn(_SLICE_COLUMN, lit(0))
        )

    def _search_cuts(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search over its key's boundaries."""
        rows = rows.withColumn(_SLICE_COLUMN, lit(0)).join(
            self._cuts.hot_keys, self._keys, "left"
        )
        for bit in reversed(range(self._cuts.most_per_key.bit_length())):
            candidate = col(_SLICE_COLUMN) + 2**bit
            boundary = get(self._cuts.positions, col("_first_cut") + candidate - 1)
            can_advance = (candidate <= col("_cut_count")) & (
                boundary <= struct(*self._order)
            )
            # Each step references the previous one several times, so inlining would grow the
            # expression tree exponentially.
            rows = rows.withColumn(
                _SLICE_COLUMN,
                evaluate_once(
                    when(can_advance, candidate).otherwise(col(_SLICE_COLUMN))
                ),
            )
        return rows.drop("_first_cut", "_cut_count")


def drop_slice_column(rows: DataFrame) -> DataFrame:
    """Drop the internal slice id column."""
    return rows.drop(_SLICE_COLUMN)


def sliced_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, splitting hot keys on the `spread_by` column.

    `spread_by` should be unique within a key. If `rows` is expensive to compute, pass a similarly
    distributed DataFrame as `like` for hot key detection. If the input has exact duplicates, pass
    `spread_by=None` to split by scan position. `rows` must then be read directly from files, so
    that a retried task sees the same row order.
    """
    if spread_by is None:
        return sliced_join(
            _with_position(rows), lookup, keys, _POSITION_COLUMN, how
        ).drop(_POSITION_COLUMN)
    slices = Slices(rows if like is None else like, keys, [spread_by])
    return drop_slice_column(slices.join(slices.scatter_nulls(rows), lookup, how))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Check the lookup table's size and broadcast it if it is small, or else use `sliced_join`."""
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return sliced_join(rows, lookup, keys, spread_by, how, like)


def filter_by_keys(rows: DataFrame, distinct_keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `distinct_keys`, filtering before any shuffle.

    Both inputs must be materialized. If the keys are too large to broadcast, the rows are
    prefiltered with an 8 MB bitmap of key hashes before the join.
    """
    keys = distinct_keys.columns
    if can_broadcast(distinct_keys):
        return rows.join(broadcast(distinct_keys), keys, "left_semi").select(
            *rows.columns
        )
    bit_index = pmod(xxhash64(*keys), lit(_BITMAP_WORDS * bitsets.WORD_BITS))
    bitmap = distinct_keys.groupBy(bitsets.word_index(bit_index).alias("_word")).agg(
        bit_or(bitsets.bit_mask(bit_index)).alias("_mask")
    )
    in_bitmap = (bitsets.word_index(bit_index) == col("_word")) & bitsets.is_bit_set(
        col("_mask"), bit_index
    )
    indexed = _with_position(rows)
    candidates = indexed.join(broadcast(bitmap), in_bitmap, "left_semi")
    return sliced_join(
        candidates, distinct_keys, keys, _POSITION_COLUMN, "left_semi", indexed
    ).select(*rows.columns)


def running_count() -> Scan:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum, including the current row."""
    return _cumulative_scan(value, F.sum, _null_safe_add, inclusive=True)


def running_product(value: Column | str) -> Scan:
    """Compute the cumulative product, including the current row."""
    return _cumulative_scan(value, product, _null_safe_multiply, inclusive=True)


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum, including the current row."""
    return _cumulative_scan(value, F.max, greatest, inclusive=True)


def max_before(value: Column | str) -> Scan:
    """Compute the maximum over preceding rows, or null if there are none."""
    return _cumulative_scan(value, F.max, greatest)


def max_after(value: Column | str) -> Scan:
    """Compute the maximum over following rows, or null if there are none."""
    return _cumulative_scan(value, F.max, greatest, direction=desc)


def min_after(value: Column | str) -> Scan:
    """Compute the minimum over following rows, or null if there are none."""
    return _cumulative_scan(value, F.min, least, direction=desc)


def sum_after(value: Column | str) -> Scan:
    """Compute the sum over following rows, or null if there are none."""
    return _cumulative_scan(value, F.sum, _null_safe_add, direction=desc)


def key_sum(value: Column | str) -> Scan:
    """Compute the sum over all rows with the same key."""
    return _key_aggregate_scan(value, F.sum)


def key_min(value: Column | str) -> Scan:
    """Compute the minimum over all rows with the same key."""
    return _key_aggregate_scan(value, F.min)


def lag_struct(*columns: str) -> Scan:
    """Get `columns` from the previous row as a struct, or null for the first row."""
    return _offset_scan(struct(*columns), lag, max_by)


def lead_struct(*columns: str) -> Scan:
    """Get `columns` from the next row as a struct, or null for the last row."""
    return _offset_scan(struct(*columns), lead, min_by)


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_POSITION_COLUMN, monotonically_increasing_id())


def _collect_boundaries(key_boundaries: DataFrame) -> _SliceBoundaries | None:
    """Collect the boundaries once so that all plan branches and task retries use the same ones."""
    spark = key_boundaries.sparkSession
    arrow_table = key_boundaries.toArrow()
    if not arrow_table.num_rows:
        return None
    boundaries = arrow_table["_cuts"].combine_chunks()
    hot_keys = (
        arrow_table.drop_columns("_cuts")
        .append_column("_first_cut", boundaries.offsets[:-1])
        .append_column("_cut_count", boundaries.value_lengths())
    )
    flattened = pa.ListArray.from_arrays([0, len(boundaries.values)], boundaries.values)
    return _SliceBoundaries(
        hot_keys=broadcast(spark.createDataFrame(hot_keys)),
        positions=spark.createDataFrame(pa.table({"cuts": flattened})).scalar(),
        most_per_key=max(boundaries.value_lengths().to_pylist()),
    )


def _cumulative_scan(value, aggregate, combine, inclusive=False, direction=asc) -> Scan:
    # Scans over following rows sort descending, because Spark recomputes an unbounded-following
    # frame for every row.
    def apply_window(frame_end, column, keys, order):
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    inside = partial(apply_window, 0 if inclusive else -1)
    across = partial(apply_window, -1)
    return Scan(value, inside, lambda column, _: aggregate(column), across, combine)


def _key_aggregate_scan(value, aggregate) -> Scan:
    def apply_window(column, keys, _):
        return aggregate(column).over(Window.partitionBy(*keys))

    def prefer_carried(inside, carried):
        return coalesce(carried, inside)

    return Scan(
        value,
        apply_window,
        lambda column, _: aggregate(column),
        apply_window,
        prefer_carried,
    )


def _offset_scan(value, offset_fn, boundary_agg) -> Scan:
    def apply_window(column, keys, order):
        return offset_fn(column).over(Window.partitionBy(*keys).orderBy(*order))

    return Scan(value, apply_window, boundary_agg, apply_window, coalesce)


def _null_safe_add(inside: Column, carried: Column) -> Column:
    return coalesce(inside + carried, inside, carried)


def _null_safe_multiply(inside: Column, carried: Column) -> Column:
    return coalesce(inside * carried, inside, carried)
