"""Opt-in headers: an event carries them only if its producer and type are on the opt-in list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    inline,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    nvl,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from postbag.functions import json
from postbag.operators.events import get_first_arrivals, header_count
from postbag.operators.slices import Slices, key_sum, lookup_join, drop_slice_column
from postbag.schemas import EVENT_KEY
from postbag.sources.scratch import materialize

_OPT_IN_KEY = ["producer", "event_type"]


def mark_opted_in(events: DataFrame, opt_in: DataFrame) -> DataFrame:
    """Add a non-null `opted_in` flag.

    Duplicate opt-in entries do not duplicate events, and a null event type never matches.
    """
    joined = lookup_join(
        events,
        _build_opt_in_lookup(opt_in),
        _OPT_IN_KEY,
        spread_by="event_id",
        how="left",
    )
    return joined.select(*events.columns, col("opted_in").isNotNull().alias("opted_in"))


def headers_from_context(context: Column) -> Column:
    """Parse the non-null top-level members of a JSON object into a string map.

    Returns an empty map if `context` is not a JSON object.
    """
    non_null_members = F.filter(
        json.parse_members(context), lambda member: member["token"].isNotNull()
    )
    headers = transform(
        non_null_members,
        lambda member: struct(member["name"], json.as_text(member["token"])),
    )
    return coalesce(map_from_entries(headers), create_map().cast("map<string, string>"))


def format_headers() -> Column:
    """Format headers as ';'-separated `name=value` pairs sorted by name, or null for a null map."""
    entries = sort_array(map_entries("headers"))
    pairs = transform(
        entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return array_join(pairs, ";").alias("header_text")


def audit_headers(feed: DataFrame, opt_in: DataFrame) -> DataFrame:
    """Check event headers against the opt-in list, per producer and event type.

    A violation is an opted-in event without a header map, or an event that has one without opt-in.
    """
    num_headers = col("header_count")
    headers_missing = isnull("header_count")
    events = get_first_arrivals(feed.select("*", header_count()))
    header_stats = events.groupBy(*_OPT_IN_KEY).agg(
        count_if(headers_missing).alias("null_headers"),
        count_if(num_headers == 0).alias("empty_headers"),
        count_if(num_headers > 0).alias("filled_headers"),
        F.max(when(headers_missing, col("received_at"))).alias("last_without"),
        F.max(when(~headers_missing, col("received_at"))).alias("last_with"),
    )
    count_columns = ["null_headers", "empty_headers", "filled_headers"]
    opted_in = col("opted_in").isNotNull()
    with_headers_count = col("empty_headers") + col("filled_headers")
    last_violation = when(opted_in, col("last_without")).otherwise(col("last_with"))
    return (
        header_stats.join(_build_opt_in_lookup(opt_in), _OPT_IN_KEY, "full")
        .fillna(0, count_columns)
        .select(
            *_OPT_IN_KEY,
            opted_in.alias("opted_in"),
            *count_columns,
            when(opted_in, col("null_headers"))
            .otherwise(with_headers_count)
            .alias("violations"),
            last_violation.alias("last_violation_at"),
        )
    )


def header_costs(feed: DataFrame) -> DataFrame:
    """Measure each header's size overhead per producer and event type to inform opt-in decisions.

    `header_bytes` sums the size of the header's name and values, and `total_bytes` that of all
    payloads and headers of the event type. `empty_values` counts events where the header's value is
    null or empty.
    """
    name = col("header_name")
    value_bytes = col("value_bytes")

    def build_size_entry(name: Column, value: Column) -> Column:
        return struct(
            name.alias("header_name"), _byte_length(value).alias("value_bytes")
        )

    # Only sizes are shuffled. The payload is included as an entry with a null header name.
    header_sizes = transform(
        map_entries("headers"),
        lambda entry: build_size_entry(entry["key"], entry["value"]),
    )
    payload_size = build_size_entry(lit(None).cast("string"), col("payload"))
    sizes = materialize(
        get_first_arrivals(
            feed.withColumn(
                "parts", array_append(nvl(header_sizes, array()), payload_size)
            )
        )
        .select(*_OPT_IN_KEY, inline("parts"))
        .groupBy(*_OPT_IN_KEY, name)
        .agg(
            count("*").alias("event_count"),
            count_if(value_bytes == 0).alias("empty_values"),
            F.sum(_byte_length(name) + value_bytes).alias("header_bytes"),
        )
    )
    slices = Slices(sizes, _OPT_IN_KEY, ["header_name"])
    return drop_slice_column(
        slices.scan(sizes, total_bytes=key_sum("header_bytes"))
    ).filter(name.isNotNull())


def reapply_opt_in(
    events: DataFrame, opt_in: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Apply the current opt-in list to stored events and record the action in `header_fix`.

    Headers without an opt-in are 'stripped'. Missing headers are 'backfilled' from `contexts`
    (producer, event_id, context), or with an empty map if no context matches. The rest are 'kept'.
    """
    events = events.drop("header_fix")
    opted_in = col("opted_in")
    has_headers = col("headers").isNotNull()
    header_fix = (
        when(opted_in == has_headers, "kept")
        .when(opted_in, "backfilled")
        .otherwise("stripped")
    )
    headers = when(opted_in, coalesce("headers", headers_from_context(col("context"))))
    return (
        mark_opted_in(events, opt_in)
        .join(contexts.select(*EVENT_KEY, "context"), EVENT_KEY, "left")
        .withColumns({"header_fix": header_fix, "headers": headers})
        .select(*events.columns, "header_fix")
    )


def _byte_length(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0))


def _build_opt_in_lookup(opt_in: DataFrame) -> DataFrame:
    return (
        opt_in.select(*_OPT_IN_KEY)
        .dropna()
        .distinct()
        .withColumn("opted_in", lit(True))
    )
