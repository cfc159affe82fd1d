"""Detect gaps and out-of-order arrivals in each producer's event ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from postbag.functions import bitsets
from postbag.operators.delivery import event_keys
from postbag.operators.slices import Slices, max_before
from postbag.schemas import EVENT_KEY
from postbag.sources.scratch import materialize


def find_id_gaps(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the id ranges missing from the feed between each producer's lowest and highest id.

    Rolled-back transactions leave harmless gaps. `delivered_ids` counts the ids in a gap that are
    in the ledger and are therefore real events. Gaps of any size are handled as ranges, without
    enumerating their ids.
    """
    event_id = col("event_id")
    in_feed = col("in_feed")
    last_seen = col("last_seen")
    return (
        _ids_around_gaps(feed, ledger)
        .filter(last_seen.isNotNull() & (~in_feed | (event_id > last_seen + 1)))
        .groupBy("producer", (last_seen + 1).alias("gap_start"))
        .agg(
            (F.max(when(in_feed, event_id)) - 1).alias("gap_end"),
            count_if(~in_feed).alias("delivered_ids"),
        )
        .filter(col("gap_end").isNotNull())
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
        .select("producer", "gap_start", "gap_end", "missing_ids", "delivered_ids")
    )


def find_high_water_misses(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return events that arrived after a higher id (`high_water`) from the same producer.

    An incremental reader that polls only for ids above its high-water mark would skip them.
    """
    arrivals = feed.groupBy(*EVENT_KEY).agg(F.min("feed_offset").alias("feed_offset"))
    return (
        Slices(feed, ["producer"], ["feed_offset"])
        .scan(arrivals, high_water=max_before("event_id"))
        .filter(col("event_id") < col("high_water"))
        .join(event_keys(ledger).withColumn("delivered", lit(True)), EVENT_KEY, "left")
        .fillna({"delivered": False})
        .select("producer", "event_id", "feed_offset", "high_water", "delivered")
    )


def _ids_around_gaps(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return feed and ledger ids near a gap, with `in_feed` and the previous feed id (`last_seen`).

    Ids are shuffled and sorted as bitmasks. Only masks that touch a gap are expanded back into ids.
    """
    event_id = col("event_id")
    word_index = col("word")
    feed_mask = col("seen")
    all_ids = feed.select(*EVENT_KEY, bitsets.bit_mask(event_id).alias("seen")).union(
        ledger.select(*EVENT_KEY, lit(0))
    )
    masks = materialize(
        all_ids.groupBy(bitsets.word_index(event_id).alias("word"), "producer").agg(
            bit_or(feed_mask).alias("seen"),
            bit_or(bitsets.bit_mask(event_id)).alias("known"),
        )
    )
    is_full = bit_count(feed_mask) == bitsets.WORD_BITS
    is_contiguous = col("seen_before") + 1 == word_index * bitsets.WORD_BITS
    prev_id_in_word = bitsets.highest_set_value(
        word_index, bitsets.bits_below(feed_mask, event_id)
    )
    return (
        Slices(masks, ["producer"], ["word"])
        .scan(
            masks,
            seen_before=max_before(bitsets.highest_set_value(word_index, feed_mask)),
        )
        .filter(~(is_full & is_contiguous))
        .withColumn("event_id", explode(bitsets.word_values(word_index)))
        .filter(bitsets.is_bit_set(col("known"), event_id))
        .select(
            *EVENT_KEY,
            bitsets.is_bit_set(feed_mask, event_id).alias("in_feed"),
            coalesce(prev_id_in_word, "seen_before").alias("last_seen"),
        )
    )
