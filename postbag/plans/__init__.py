"""Predefined pipelines (plans) that run the library on a folder containing the standard tables.

Each plan takes `(spark, folder)` and returns a DataFrame. Plans that persist output write it under
`store` and return the data read back from there. Streaming plans also take a `run`. By default,
each call creates a new `store` and `run`; pass the same ones again to resume an earlier call.

Each plan with an exact result has a DuckDB reference query of the same name in the `sql` folder
that defines its expected output.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from postbag.plans import accounts, deliveries, feed, outboxes, warehouse


def expected_sql(plan_name: str) -> str | None:
    """Return the reference SQL for a plan's expected result, or None if it has none."""
    sql_file = resources.files(__name__) / "sql" / f"{plan_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
