"""Data quality checks for events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, inline, trim

from postbag.functions import json, utc
from postbag.operators.headers import mark_opted_in

CHECKS = ["blank_type", "bad_payload", "future_time", "unasked_headers"]


def validate_events(
    events: DataFrame, opt_in: DataFrame, clock_tolerance_us: int = 5 * utc.MINUTE_US
) -> DataFrame:
    """Add a failure flag for each of `CHECKS`, and `is_valid`, which is true if all checks pass.

    The event type must not be blank, the payload must be null or a single JSON object, event time
    must not exceed arrival time by more than the tolerance, and headers require an opt-in.
    """
    payload = col("payload")
    failure_flags = {
        "blank_type": trim("event_type") == "",
        "bad_payload": payload.isNotNull() & ~json.is_object(payload),
        "future_time": utc.micros_between("received_at", "occurred_at")
        > clock_tolerance_us,
        "unasked_headers": col("headers").isNotNull() & ~col("opted_in"),
    }
    return (
        mark_opted_in(events, opt_in)
        .withColumns(failure_flags)
        .withColumn("is_valid", ~greatest(*CHECKS))
        .drop("opted_in")
    )


def payload_schema_drift(events: DataFrame) -> DataFrame:
    """Profile top-level payload fields by event type and JSON type, with first and last seen times.

    `type_conflict` flags fields seen with more than one non-null type. Payloads that are not JSON
    objects are excluded.
    """
    field_key = ["producer", "event_type", "field_name"]
    members = inline(json.parse_members(col("payload"))).alias("field_name", "token")
    fields = events.select("producer", "event_type", "received_at", members)
    # The window runs after aggregation, so each field has at most six rows, one per JSON type.
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy(*field_key)
    )
    return (
        fields.groupBy(*field_key, json.type_of(col("token")).alias("json_type"))
        .agg(
            count("*").alias("event_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("type_conflict", type_count > 1)
    )
