"""Exact 64-bit arithmetic. Spark's `/` casts to double, which loses precision on large IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def quotient(value: Column | str, divisor: Column | int) -> Column:
    """Divide `value` by `divisor`, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))
