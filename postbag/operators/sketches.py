"""Compact, mergeable sketches for approximate queries over a feed or ledger of any size."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from postbag.functions import bitsets, utc
from postbag.functions.names import qualify_id, split_qualified_id
from postbag.operators.delivery import event_keys
from postbag.schemas import EVENT_KEY

# 2^14 registers: 8 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

# Blocked Bloom filter: each event sets two bits in every word of one block.
# These settings use 2.5 bytes per event, with a false positive rate of about 1 in 700.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(4)]
_EVENTS_PER_BLOCK = 16

_SKETCH_MERGE_GROUPS = 256


def build_daily_entity_sketches(feed: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of entity ids per producer and arrival day."""
    return feed.groupBy("producer", utc.day("received_at").alias("feed_day")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("entity_id", _HLL_PRECISION).alias("entities"),
    )


def estimate_distinct_entities(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each producer's distinct entity count over an inclusive date range."""
    return (
        sketches.filter(col("feed_day").between(first_day, last_day))
        .groupBy("producer")
        .agg(hll_sketch_estimate(hll_union_agg("entities")).alias("entities"))
    )


def estimate_active_entities(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct entity counts per producer."""
    day_window = Window.partitionBy("producer").orderBy(unix_date("feed_day"))

    def estimate_distinct(frame_start: int) -> Column:
        merged = hll_union_agg("entities").over(day_window.rangeBetween(frame_start, 0))
        return hll_sketch_estimate(merged)

    return sketches.select(
        "producer",
        "feed_day",
        "row_count",
        estimate_distinct(0).alias("entities_day"),
        estimate_distinct(-6).alias("entities_week"),
        estimate_distinct(Window.unboundedPreceding).alias("entities_so_far"),
    )


def find_hot_entities(feed: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find entities that account for at least `1 / one_in_n` of the feed's rows, in a single pass.

    Each task builds a fixed-size frequent-items sketch, which avoids shuffling by entity. There are
    no false negatives. `estimated_rows` never underestimates, and overestimates by less than a
    third of the threshold, so entities within that margin below it may also be returned.
    """
    max_items_tracked = lit(8 * one_in_n)
    qualified_id = qualify_id("producer", "entity_id")
    partial_sketches = feed.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", qualified_id, max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant: a global aggregate would try to combine sketches of empty tasks and fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    candidates = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in_n))
    return (
        merged.select("total_rows", inline(candidates))
        .filter(col("count") * one_in_n >= col("total_rows"))
        .select(
            *split_qualified_id("item", "producer", "entity_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def build_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a Bloom filter of the ledger's events as a DataFrame with one row per block.

    The filter is built and probed in parallel and does not need to fit in a single node's memory.
    """
    event_count = ledger.agg(approx_count_distinct(xxhash64(*EVENT_KEY), 0.03)).first()[
        0
    ]
    num_blocks = event_count // _EVENTS_PER_BLOCK + 1
    return (
        ledger.groupBy(_block(num_blocks))
        .agg(
            *(bit_or(_bloom_bit_mask(word)).alias(word) for word in _BLOOM_WORD_COLUMNS)
        )
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each event in the feed with `maybe_delivered`. False means definitely not delivered."""
    size_row = bloom_filter.select("blocks").first()
    word_matches = [
        col(word).bitwiseAND(_bloom_bit_mask(word)) == _bloom_bit_mask(word)
        for word in _BLOOM_WORD_COLUMNS
    ]
    might_contain = coalesce(least(*word_matches), lit(False))
    return (
        event_keys(feed)
        .select("*", _block(size_row.blocks if size_row else 1))
        .join(bloom_filter, "block", "left")
        .select("producer", "event_id", might_contain.alias("maybe_delivered"))
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64(*EVENT_KEY), lit(num_blocks)).alias("block")


def _bloom_bit_mask(word_column: str) -> Column:
    word_hash = F.hash(xxhash64(*EVENT_KEY), lit(word_column))
    return bitsets.bit_mask(word_hash).bitwiseOR(
        bitsets.bit_mask(shiftright(word_hash, 6))
    )
