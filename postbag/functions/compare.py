"""Null-safe comparisons: null equals null and differs from every non-null value."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when


def is_distinct_from(left: str, right: str) -> Column:
    """Return whether two columns differ. The result is never null."""
    return ~col(left).eqNullSafe(col(right))


def any_distinct_from(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Return whether the columns in any pair differ. The result is never null."""
    return reduce(
        or_, (is_distinct_from(left, right) for left, right in column_pairs), lit(False)
    )


def join_flagged_names(flags: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose flag is true, in the given order."""
    return concat_ws(",", *(when(flag, name) for name, flag in flags.items()))
