"""Helpers to evaluate an expression once. By default, Spark inlines it at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Return the expression as its own column, wrapped in a generator to prevent inlining."""
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `expr`, evaluating `expr` once no matter how often it is referenced."""
    return transform(array(expr), body)[0]
