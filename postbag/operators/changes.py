"""Derive, compact and apply change data capture (CDC) logs.

A change log has the table's key, `op` ('I', 'U' or 'D'), and `before_<column>` and
`after_<column>` for each non-key column. A captured log also has `lsn`, which identifies a change
and defines the authoritative order, and `committed_at`, which is neither unique nor monotonic.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postbag.functions.compare import any_distinct_from, is_distinct_from
from postbag.operators.picks import first_per_key

OPS = ("I", "U", "D")

_EVENT_SUFFIXES = {"I": "created", "U": "updated", "D": "deleted"}


def filter_row_changes(log: DataFrame) -> DataFrame:
    """Filter a log to inserts, updates and deletes, keeping duplicates."""
    return log.filter(col("op").isin(*OPS))


def deduplicate_changes(log: DataFrame) -> DataFrame:
    """Return a captured log's inserts, updates and deletes, deduplicated by `lsn`."""
    return first_per_key(filter_row_changes(log), ["lsn"], ["lsn"])


def get_latest_changes(log: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest `lsn` for each key, including deletes."""
    return first_per_key(filter_row_changes(log), [key], [desc("lsn")])


def logged_columns(log: DataFrame) -> list[str]:
    """Return the names of the non-key table columns captured in the log."""
    return [
        name.removeprefix("after_") for name in log.columns if name.startswith("after_")
    ]


def value_columns(table: DataFrame, key: str) -> list[str]:
    """Return the names of a table's non-key columns."""
    return [name for name in table.columns if name != key]


def row_image(side: str, columns: Sequence[str]) -> list[Column]:
    """Return a change's 'before' or 'after' image, aliased to the table's column names."""
    return [col(f"{side}_{name}").alias(name) for name in columns]


def event_type_for_op(op: Column, entity: str) -> Column:
    """The type of the event that announces a change, such as `account.created` for 'I'."""
    map_args = [
        lit(text) for pair in event_types_by_op(entity).items() for text in pair
    ]
    return create_map(*map_args)[op]


def event_types_by_op(entity: str) -> dict[str, str]:
    """Return the mapping from op to event type for an entity."""
    return {op: f"{entity}.{suffix}" for op, suffix in _EVENT_SUFFIXES.items()}


def is_effective_change(columns: Sequence[str]) -> Column:
    """Return a predicate that is false for no-op updates, which leave `columns` unchanged."""
    pairs = ((f"before_{name}", f"after_{name}") for name in columns)
    return (col("op") != "U") | any_distinct_from(pairs)


def apply_changes(
    base: DataFrame, changes: DataFrame, key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Merge changes into a table. Requires at most one change per key (see `get_latest_changes`).

    Inserts and updates are both upserts, and deleting an unknown key is a no-op, so the merge is
    idempotent. The columns in `carry` are copied from the change and are null for unchanged rows.
    The base is not shuffled if the changed keys are small enough for Spark to broadcast.
    """
    upserts = changes.filter(col("op") != "D").select(
        key, *row_image("after", value_columns(base, key)), *carry
    )
    unchanged = base.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def roll_back_changes(
    table: DataFrame, log: DataFrame, key: str, since: datetime, until: datetime
) -> DataFrame:
    """Roll a snapshot taken at `until` back to `since` using the log's before images.

    `undone` is the number of changes reverted for each row.
    """
    columns = value_columns(table, key)
    in_period = (col("committed_at") >= lit(since)) & (col("committed_at") < lit(until))
    inverse_change = struct(
        when(col("op") == "I", "D").otherwise("U").alias("op"),
        *(col(f"before_{name}").alias(f"after_{name}") for name in columns),
    )
    undo_log = (
        deduplicate_changes(log.filter(in_period))
        .groupBy(key)
        .agg(
            min_by(inverse_change, "lsn").alias("restored"), count("*").alias("undone")
        )
        .select(key, "restored.*", "undone")
    )
    return apply_changes(table, undo_log, key, carry=["undone"]).fillna({"undone": 0})


def table_as_of(
    base: DataFrame, log: DataFrame, key: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a table snapshot for each timestamp (`as_of`) in one pass over the base and the log.

    For each key, the change with the highest `lsn` committed at or before the timestamp applies.
    """
    columns = value_columns(base, key)
    after_image = when(col("op") != "D", struct(*row_image("after", columns)))
    row_state = struct(after_image.alias("row"))

    def latest_change_at(as_of: datetime) -> Column:
        return max_by(row_state, when(col("committed_at") <= lit(as_of), col("lsn")))

    def build_snapshot_row(index: int, as_of: datetime) -> Column:
        change = col("deciding")[index]
        row = when(change.isNull(), col("base")).otherwise(change["row"])
        return struct(lit(as_of).alias("as_of"), row.alias("row"))

    latest_changes = (
        filter_row_changes(log)
        .filter(col("committed_at") <= lit(max(timestamps)))
        .groupBy(key)
        .agg(array(*map(latest_change_at, timestamps)).alias("deciding"))
    )
    return (
        base.select(key, struct(*columns).alias("base"))
        .join(latest_changes, key, "full")
        .select(
            key,
            inline(
                array(*(build_snapshot_row(*pair) for pair in enumerate(timestamps)))
            ),
        )
        .filter(col("row").isNotNull())
        .select("as_of", key, "row.*")
    )


def compact_changes(log: DataFrame, key: str) -> DataFrame:
    """Compact a log to at most one net change per key, from first before image to last after image.

    Rows that were inserted and then deleted, or that have no net change, are dropped.
    """
    columns = logged_columns(log)
    before_image = when(
        col("op") != "I", struct(*(f"before_{name}" for name in columns))
    )
    after_image = when(col("op") != "D", struct(*(f"after_{name}" for name in columns)))
    existed_before = col("before").isNotNull()
    exists_after = col("after").isNotNull()
    net_op = when(~existed_before, "I").when(~exists_after, "D").otherwise("U")
    return (
        deduplicate_changes(log)
        .groupBy(key)
        .agg(
            F.max("lsn").alias("last_lsn"),
            count("*").alias("change_count"),
            min_by(before_image, "lsn").alias("before"),
            max_by(after_image, "lsn").alias("after"),
        )
        .filter(existed_before | exists_after)
        .select(
            key, net_op.alias("op"), "last_lsn", "change_count", "before.*", "after.*"
        )
        .filter(is_effective_change(columns))
    )


def visible_changes(
    log: DataFrame, key: str, row_filter: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the changes to a view of the table restricted to `row_filter` and `columns`.

    An update that moves a row into the view becomes an insert, and one that moves it out becomes a
    delete. The result is deduplicated and has the key, `lsn`, `op`, `tx_id` and the new values.
    """
    changes = filter_row_changes(log)
    log_columns = logged_columns(log)
    for side, op_without_image in (("before", "I"), ("after", "D")):
        with_image = changes.withColumns(
            {name: col(f"{side}_{name}") for name in log_columns}
        )
        is_visible = (col("op") != op_without_image) & row_filter.eqNullSafe(True)
        changes = with_image.withColumn(f"_seen_{side}", is_visible)
    visible_before = col("_seen_before")
    visible_after = col("_seen_after")
    op = when(~visible_before, "I").when(~visible_after, "D").otherwise("U")
    published = (
        changes.filter(visible_before | visible_after)
        .withColumn("op", op)
        .filter(is_effective_change(columns))
    )
    values = (when(visible_after, col(name)).alias(name) for name in columns)
    return first_per_key(
        published.select(key, "lsn", "op", "tx_id", *values), ["lsn"], ["lsn"]
    )


def column_changes(log: DataFrame, key: str) -> DataFrame:
    """Build an audit trail: one row per change and modified column, with both values as strings."""
    columns = logged_columns(log)
    masked_images = {
        f"{side}_{name}": when(col("op") != op_without_image, col(f"{side}_{name}"))
        for side, op_without_image in (("before", "I"), ("after", "D"))
        for name in columns
    }
    entries = [
        struct(
            lit(name).alias("column_name"),
            col(f"before_{name}").cast("string").alias("old_value"),
            col(f"after_{name}").cast("string").alias("new_value"),
            is_distinct_from(f"before_{name}", f"after_{name}").alias("altered"),
        )
        for name in columns
    ]
    # Deduplicate last so that unchanged values are never shuffled.
    return (
        filter_row_changes(log)
        .withColumns(masked_images)
        .select("*", inline(array(*entries)))
        .filter("altered")
        .select(
            "lsn", "column_name", key, "op", "committed_at", "old_value", "new_value"
        )
        .distinct()
    )
