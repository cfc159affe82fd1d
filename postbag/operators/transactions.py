"""Event generation, dual-write auditing and replay ordering for change log transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, lit, struct, to_json, when

from postbag.functions import utc
from postbag.operators.changes import (
    deduplicate_changes,
    event_type_for_op,
    event_types_by_op,
    row_image,
    logged_columns,
    filter_row_changes,
)
from postbag.operators.graphs import find_roots, find_connected_groups
from postbag.operators.outbox import build_envelope
from postbag.operators.slices import Slices, key_min, key_sum, running_count
from postbag.sources.scratch import materialize


def changes_to_events(
    log: DataFrame, key: str, producer: str, entity: str, opt_in: DataFrame
) -> DataFrame:
    """An envelope for each change, with the lsn as its id and a type such as `account.updated`.

    The payload holds the after values, nulls included, and is null for a delete. Types that have
    opted in carry the header `tx_id`.
    """
    after_json = to_json(
        struct(*row_image("after", logged_columns(log))), {"ignoreNullFields": "false"}
    )
    events = deduplicate_changes(log).select(
        lit(producer).alias("producer"),
        col("lsn").alias("event_id"),
        col(key).alias("entity_id"),
        event_type_for_op(col("op"), entity).alias("event_type"),
        col("committed_at").alias("occurred_at"),
        when(col("op") != "D", after_json).alias("payload"),
        col("tx_id").cast("string"),
    )
    return build_envelope(events, opt_in, create_map(lit("tx_id"), "tx_id"))


def audit_dual_writes(
    events: DataFrame, log: DataFrame, key: str, entity: str
) -> DataFrame:
    """Find mismatches between change and event counts per transaction, key and operation.

    `events` must come from the producer that owns the table. `problem` is 'event_missing' if there
    are more changes than events, and 'change_missing' if there are more events than changes.
    """
    op_by_type = {
        event_type: op for op, event_type in event_types_by_op(entity).items()
    }
    change_rows = deduplicate_changes(log).select(
        "tx_id", key, "op", lit(True).alias("is_change")
    )
    event_rows = (
        events.filter(col("tx_id").isNotNull() & col("event_type").isin(*op_by_type))
        .replace(op_by_type, subset=["event_type"])
        .select("tx_id", "entity_id", "event_type", lit(False))
    )
    count_diff = col("change_count") - col("event_count")
    return (
        change_rows.union(event_rows)
        .groupBy("tx_id", key, "op")
        .agg(
            count_if("is_change").alias("change_count"),
            count_if(~col("is_change")).alias("event_count"),
        )
        .filter(count_diff != 0)
        .withColumn(
            "problem", when(count_diff > 0, "event_missing").otherwise("change_missing")
        )
    )


def assign_replay_groups(log: DataFrame, key: str) -> DataFrame:
    """Split each day's transactions into groups with disjoint keys for parallel replay.

    `group_id` is the group's minimum `tx_id`. `replay_seq` orders its transactions by first LSN.
    """
    changes = filter_row_changes(log).select(
        utc.day("committed_at").alias("commit_day"),
        col("tx_id").alias("member"),
        col(key).alias("link"),
        "lsn",
    )
    first_lsns = changes.groupBy("commit_day", "member").agg(
        F.min("lsn").alias("first_lsn")
    )
    grouped = materialize(
        find_connected_groups(changes, scope=["commit_day"]).join(
            first_lsns, ["commit_day", "member"]
        )
    )
    sequenced = Slices(grouped, ["group", "commit_day"], ["first_lsn"]).scan(
        grouped,
        replay_seq=running_count(),
        group_id=key_min("member"),
        group_size=key_sum(lit(1)),
    )
    return sequenced.select(
        "commit_day",
        col("member").alias("tx_id"),
        "group_id",
        "group_size",
        "replay_seq",
    )


def compute_load_order(table: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Compute a topological load order for a table with a self-referencing foreign key.

    A 'loadable' row is assigned the `wave` after its parent's. The outcome is 'orphan' if the row's
    ancestor chain references a nonexistent key (`missing_id`), and 'cycle' if it never terminates.
    """
    ancestry = find_roots(
        table.select(col(key).alias("node"), col(parent_key).alias("parent"))
    )
    ancestors_exist = col("missing_parent").isNull()
    outcome = (
        when(col("top").isNull(), "cycle")
        .when(ancestors_exist, "loadable")
        .otherwise("orphan")
    )
    return ancestry.select(
        col("node").alias(key),
        outcome.alias("outcome"),
        when(ancestors_exist, col("depth")).alias("wave"),
        col("missing_parent").alias("missing_id"),
    )
