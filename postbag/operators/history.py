"""Reconstruct a table's row history from a base snapshot and its change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from postbag.operators.changes import (
    deduplicate_changes,
    row_image,
    filter_row_changes,
    value_columns,
)
from postbag.operators.slices import (
    Slices,
    lead_struct,
    lag_struct,
    running_max,
    running_sum,
)
from postbag.sources.scratch import materialize


def base_states(base: DataFrame, key: str) -> DataFrame:
    """Convert each snapshot row to a `state` struct. Its null `lsn` sorts before every change."""
    return base.select(
        key,
        lit(None).cast("bigint").alias("lsn"),
        lit(None).cast("timestamp").alias("committed_at"),
        struct(*value_columns(base, key)).alias("state"),
    )


def with_state_after_change(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each change's after-image as `state`, or null for a delete."""
    state = when(col("op") != "D", struct(*row_image("after", columns)))
    return changes.withColumn("state", state)


def build_row_history(base: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity interval per row version.

    No-op changes create no version, and a delete only closes the current one. Commit timestamps are
    not adjusted, so an interval may be empty or negative.
    """
    state = col("state")
    slices = Slices(log, [key], ["lsn"])
    timeline = _build_timeline(base, log, key).select(
        key, "lsn", "committed_at", "state"
    )
    transitions = slices.scan(timeline, prior=lag_struct("state"))
    effective_changes = transitions.filter(
        state.isNull() | ~state.eqNullSafe(col("prior.state"))
    ).drop("prior")
    versions = slices.scan(
        effective_changes,
        version_no=running_sum(state.isNotNull().cast("int")),
        successor=lead_struct("committed_at"),
    )
    return versions.filter(state.isNotNull()).select(
        key,
        "version_no",
        "state.*",
        col("committed_at").alias("valid_from"),
        col("successor.committed_at").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
    )


def find_change_chain_breaks(base: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Find changes inconsistent with the row's previous state, which suggests lost changes."""
    op = col("op")
    prior_state = col("prior.state")
    before_image = struct(*row_image("before", value_columns(base, key))).alias(
        "before"
    )
    problem = (
        when(op == "I", when(prior_state.isNotNull(), "insert_of_present"))
        .when(prior_state.isNull(), "change_of_absent")
        .when(~prior_state.eqNullSafe(col("before")), "before_mismatch")
    )
    timeline = _build_timeline(base, log, key).select(
        key, "lsn", "op", before_image, "state"
    )
    transitions = Slices(log, [key], ["lsn"]).scan(
        timeline, prior=lag_struct("lsn", "state")
    )
    return transitions.select(
        "lsn", key, "op", problem.alias("problem"), col("prior.lsn").alias("prev_lsn")
    ).filter(op.isNotNull() & col("problem").isNotNull())


def with_state_as_of(
    events: DataFrame, base: DataFrame, log: DataFrame, key: str
) -> DataFrame:
    """As-of join each event to the `state` of its entity's row at event time.

    `events` must come from the table's own producer. Of the changes committed by that time, the one
    with the highest LSN is used (`state_lsn`). The state is null if the row did not exist. Events
    and changes are unioned into one timeline per key to avoid a many-to-many join.
    """
    version = struct("lsn", "state").alias("version")
    commit_time = col("committed_at").alias("instant")
    changes = with_state_after_change(filter_row_changes(log), value_columns(base, key))
    event_times = events.select(
        col("entity_id").alias(key), col("occurred_at").alias("instant"), "event_id"
    )
    commits = changes.groupBy(key, commit_time).agg(
        max_by(version, "lsn").alias("version")
    )
    versions = (
        base_states(base, key).select(key, commit_time, version).unionByName(commits)
    )
    # Changes have a null event_id, so they sort before events with the same timestamp.
    timeline = materialize(versions.unionByName(event_times, allowMissingColumns=True))
    return (
        Slices(timeline, [key], ["instant", "event_id"])
        .scan(timeline, deciding=running_max("version"))
        .filter(col("event_id").isNotNull())
        .select(
            "event_id",
            key,
            col("instant").alias("occurred_at"),
            "deciding.state",
            col("deciding.lsn").alias("state_lsn"),
        )
    )


def _build_timeline(base: DataFrame, log: DataFrame, key: str) -> DataFrame:
    changes = with_state_after_change(
        deduplicate_changes(log), value_columns(base, key)
    )
    return base_states(base, key).unionByName(changes, allowMissingColumns=True)
