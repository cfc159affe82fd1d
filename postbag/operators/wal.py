"""Parse and merge raw lines from a decoded write-ahead log (WAL).

Each line is a JSON object with `lsn`, `at`, `op` ('I', 'U', 'D', or 'H' for a heartbeat), `table`,
`id` and, for inserts and updates, `row`. An update's `row` may contain a subset of the columns.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, max_by, struct, trim, when

from postbag.functions import json, utc
from postbag.functions.evaluation import evaluate_once
from postbag.operators.picks import first_per_key

_LINE_FIELDS = ["lsn", "at", "op", "table", "id", "row"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add its validation status as `verdict`.

    The first matching status applies: 'blank', 'malformed' (not a single JSON object), 'heartbeat',
    'invalid' (a field is missing or has the wrong type) or 'sound' (a valid change).
    """
    is_valid = (
        _is_change() & (col("table_name") != "") & col("committed_at").isNotNull()
    )
    status = (
        when(col("line").isNull() | (trim("line") == ""), "blank")
        .when(~col("is_object"), "malformed")
        .when(col("op") == "H", "heartbeat")
        .when(is_valid, "sound")
        .otherwise("invalid")
    )
    parsed = _with_typed_fields(lines).withColumns(
        {"verdict": status, "row": json.as_text(col("row"))}
    )
    return parsed.drop("is_object")


def merge_partial_updates(
    lines: DataFrame, table_name: str, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Reconstruct a table's current rows from its changes, with `row_id` and `last_lsn`.

    `parsers` maps each column name to a parser such as `json.as_long`. Each column takes its value
    from the latest change that includes it, looking back no further than the latest insert or
    delete. A JSON null or a value of the wrong type sets it to null. Timestamps are not validated.
    """
    op = col("op")
    lsn = col("lsn")
    row = col("row")

    def build_assignment(name: str) -> Column:
        value = parsers[name](col("tokens")[name]).alias("value")
        return when((op != "U") | array_contains("named", name), struct(value)).alias(
            name
        )

    def get_latest(name: str) -> Column:
        return max_by(col(name)["value"], when(col(name).isNotNull(), lsn)).alias(name)

    changes = (
        _with_typed_fields(lines)
        .filter((col("table_name") == table_name) & _is_change())
        .withColumn(
            "tokens",
            evaluate_once(
                when(op != "D", json.parse_nested_fields(row, list(parsers)))
            ),
        )
        .withColumn("named", json.nested_field_names(row))
        .select("line_no", "lsn", "row_id", "op", *map(build_assignment, parsers))
    )
    return (
        first_per_key(changes, ["lsn"], ["line_no"])
        .groupBy("row_id")
        .agg(
            *map(get_latest, parsers),
            F.max(lsn).alias("last_lsn"),
            max_by(op, lsn).alias("op"),
        )
        .filter(op != "D")
        .drop("op")
    )


def _with_typed_fields(lines: DataFrame) -> DataFrame:
    """Add a typed column per JSON field, set to null if the field is missing or has the wrong type.

    `row` is left as a JSON token.
    """
    fields = col("_members")
    row = when(json.type_of(fields["row"]) == "object", fields["row"])
    return lines.withColumn(
        "_members", evaluate_once(json.fields(col("line"), _LINE_FIELDS))
    ).select(
        *lines.columns,
        fields.isNotNull().alias("is_object"),
        json.as_long(fields["lsn"]).alias("lsn"),
        json.as_string(fields["table"]).alias("table_name"),
        json.as_string(fields["op"]).alias("op"),
        json.as_long(fields["id"]).alias("row_id"),
        utc.parse_timestamp(json.as_string(fields["at"])).alias("committed_at"),
        row.alias("row"),
    )


def _is_change() -> Column:
    is_complete_op = (col("op") == "D") | (
        col("op").isin("I", "U") & col("row").isNotNull()
    )
    return col("lsn").isNotNull() & col("row_id").isNotNull() & is_complete_op
