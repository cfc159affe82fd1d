"""Deduplicate an at-least-once feed into events and derive entity state from them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    lit,
    map_entries,
    map_keys,
    max_by,
    min_by,
    sort_array,
    struct,
    substr,
    when,
)

from postbag.functions.compare import join_flagged_names
from postbag.operators.picks import first_per_key
from postbag.operators.slices import Slices, max_before, running_count, filter_by_keys
from postbag.schemas import ENTITY_KEY, EVENT_KEY
from postbag.sources.scratch import materialize


def is_tombstone() -> Column:
    """Return whether the event deletes its entity."""
    return col("event_type").endswith(".deleted")


def header_count() -> Column:
    """Return the number of headers, or null if the event has no header map."""
    return array_size(map_keys("headers")).alias("header_count")


def header(name: str) -> Column:
    """Return a header's value, aliased to the header name, or null if it is absent."""
    return col("headers")[name].alias(name)


def get_first_arrivals(feed: DataFrame) -> DataFrame:
    """Return the row with the lowest `feed_offset` for each event."""
    return first_per_key(feed, EVENT_KEY, ["feed_offset"])


def dedupe_events(
    feed: DataFrame,
    keys: Sequence[str] = tuple(EVENT_KEY),
    order_by: Sequence[str] = ("occurred_at", "feed_offset"),
) -> DataFrame:
    """Keep each event's entire first row by `order_by`, adding its row count as `copies`."""
    content = struct(*(name for name in feed.columns if name not in keys))
    return (
        feed.groupBy(*keys)
        .agg(
            min_by(content, struct(*order_by)).alias("earliest"),
            count("*").alias("copies"),
        )
        .select(*keys, "earliest.*", "copies")
    )


def latest_state(
    events: DataFrame,
    entity_keys: Sequence[str] = tuple(ENTITY_KEY),
    order_by: str = "event_id",
    tombstone: Column | None = None,
) -> DataFrame:
    """Return each entity's latest event by `order_by`, unless that event is a tombstone.

    Tombstones are dropped after selecting the latest event. Dropping them first would resurrect
    deleted entities.
    """
    is_delete = is_tombstone() if tombstone is None else tombstone
    return first_per_key(events, entity_keys, [desc(order_by)]).filter(
        ~is_delete.eqNullSafe(True)
    )


def entity_slices(feed: DataFrame) -> Slices:
    """Build slices for scanning each entity's events in id order."""
    return Slices(feed, ENTITY_KEY, ["event_id"])


def with_entity_sequence(
    feed: DataFrame, entity_column: str = "entity_id"
) -> DataFrame:
    """Return each event's per-entity sequence number and previous id so consumers can check order.

    Ids are ordered only within a producer, so each producer's entities are numbered separately.
    """
    events = get_first_arrivals(feed).select("producer", "event_id", entity_column)
    sequenced = Slices(feed, [entity_column, "producer"], ["event_id"]).scan(
        events, seq=running_count(), prev_event_id=max_before("event_id")
    )
    return sequenced.select(*events.columns, "seq", "prev_event_id")


def compact_event_log(feed: DataFrame, retention_cutoff: datetime) -> DataFrame:
    """Compact the feed to the first arrivals needed to rebuild every entity's state.

    `kept_as` records why each event is retained. Events received at or after `retention_cutoff`
    are 'recent'. An older event is retained, as 'latest', only if it has its entity's highest id.
    If that event is a tombstone it is retained, as 'tombstone', only while a recent event with a
    lower id would otherwise resurrect the entity.

    The highest ids are computed without the event content, so the content is shuffled only once.
    """
    is_recent = col("received_at") >= lit(retention_cutoff)
    has_recent = col("_has_recent")
    # Null producers must match in the join below, but a null-safe join would reshuffle the events.
    producer = col("producer")
    events = get_first_arrivals(
        feed.withColumns({"producer": _escape_null(producer), "_recent": is_recent})
    )
    latest_before_cutoff = (
        events.groupBy(*ENTITY_KEY)
        .agg(
            F.max("event_id").alias("event_id"),
            max_by("_recent", "event_id").alias("head_is_recent"),
            bool_or("_recent").alias("_has_recent"),
        )
        .filter(~col("head_is_recent"))
        .select(*EVENT_KEY, has_recent)
    )
    retention_reason = (
        when(is_recent, "recent").when(is_tombstone(), "tombstone").otherwise("latest")
    )
    # The events are already partitioned and sorted by the join key, so they are not reshuffled.
    return (
        events.join(latest_before_cutoff.hint("merge"), EVENT_KEY, "left")
        .filter(is_recent | (has_recent.isNotNull() & (~is_tombstone() | has_recent)))
        .select(*feed.columns)
        .withColumns(
            {"producer": _unescape_null(producer), "kept_as": retention_reason}
        )
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Return events whose duplicates differ in content, where deduplication would lose data.

    Each distinct `feed_offset` counts as one copy. Header order is ignored, and everything else is
    compared exactly. Duplicated keys are found first so that only their content is shuffled.
    """
    has_duplicates = (F.min("feed_offset") < F.max("feed_offset")).alias("several")
    duplicate_keys = materialize(
        feed.groupBy(*EVENT_KEY)
        .agg(has_duplicates)
        .filter("several")
        .select(*EVENT_KEY)
    )
    content = {
        "entity_id": col("entity_id"),
        "event_type": col("event_type"),
        "occurred_at": col("occurred_at"),
        "payload": col("payload"),
        "headers": sort_array(map_entries("headers")),
    }
    content_columns = (value.alias(name) for name, value in content.items())
    duplicates = (
        filter_by_keys(feed, duplicate_keys)
        .select(*EVENT_KEY, "feed_offset", *content_columns)
        .distinct()
    )
    variants = duplicates.groupBy(*EVENT_KEY, *content).agg(
        count("*").alias("copies"),
        F.min("feed_offset").alias("first_offset"),
        F.max("feed_offset").alias("last_offset"),
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    conflict_flags = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in content
    }
    return (
        variants.groupBy(*EVENT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            join_flagged_names(conflict_flags).alias("differing_columns"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .filter(col("variants") > 1)
        .select(
            "producer",
            "event_id",
            "copies",
            "variants",
            "differing_columns",
            "first_offset",
            "last_offset",
        )
    )


def _escape_null(text: Column) -> Column:
    """Encode null as "?". Strings that start with "?" get an extra "?" to avoid collisions."""
    return when(~text.startswith("?"), text).otherwise(concat_ws("", lit("?"), text))


def _unescape_null(text: Column) -> Column:
    return when(~text.startswith("?"), text).when(text != "?", substr(text, lit(2)))
