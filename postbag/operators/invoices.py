"""Parse legacy and current invoice payloads into typed amounts and line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    zeroifnull,
)

from postbag.functions import json
from postbag.functions.compare import join_flagged_names
from postbag.functions.evaluation import let, evaluate_once

_AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DECIMAL_DIGITS = 30


def parse_invoices(events: DataFrame) -> DataFrame:
    """Add `amount_cents`, `lines` and a validation failure `reason` (null if valid) to each event.

    A valid payload is a single JSON object. Its `amount` is a number (a numeric string in legacy
    payloads) that fits in 64 bits as cents, rounded half away from zero. Its `lines` are objects
    with a string `sku` and an integer `qty`.
    """
    members, lines = col("_members"), col("lines")
    parsed = (
        events.withColumn(
            "_members", evaluate_once(json.fields(col("payload"), ["amount", "lines"]))
        )
        .withColumn("amount_cents", evaluate_once(_parse_cents(members["amount"])))
        .withColumn(
            "lines",
            evaluate_once(transform(json.elements(members["lines"]), _parse_line_item)),
        )
    )
    has_incomplete_line = exists(
        lines, lambda line: line["sku"].isNull() | line["qty"].isNull()
    )
    error_flags = {
        "bad_amount": isnull("amount_cents"),
        "bad_lines": lines.isNull() | has_incomplete_line,
    }
    reason = when(members.isNull(), "not_an_object").otherwise(
        join_flagged_names(error_flags)
    )
    return parsed.withColumn("reason", nullif(reason, lit(""))).drop("_members")


def _parse_cents(token: Column) -> Column:
    def round_to_cents(number: Column) -> Column:
        # Bound the exponent first: decimal arithmetic would expand 1e1000000000 digit by digit.
        exponent = zeroifnull(regexp_extract(number, "[eE](.*)", 1).try_cast("double"))
        max_exponent = length(number) + _DECIMAL_DIGITS
        is_negligible = number.rlike(r"\A-?[0.]+(?:[eE]|\z)") | (
            exponent < -max_exponent
        )
        cents = (number.try_cast(f"decimal({_DECIMAL_DIGITS}, 2)") * 100).try_cast(
            "bigint"
        )
        return when(is_negligible, 0).when(exponent <= max_exponent, cents)

    text = json.as_string(token)
    is_number = json.type_of(token) == "number"
    return let(
        when(is_number, token).when(text.rlike(_AMOUNT_PATTERN), text), round_to_cents
    )


def _parse_line_item(token: Column) -> Column:
    def cast_fields(line: Column) -> Column:
        sku = json.as_string(line["sku"])
        qty = json.as_long(line["qty"])
        return struct(sku.alias("sku"), qty.alias("qty"))

    is_object = json.type_of(token) == "object"
    return let(
        when(is_object, json.parse_nested_fields(token, ["sku", "qty"])), cast_fields
    )
