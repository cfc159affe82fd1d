"""Query plans for the warehouse database's raw write-ahead log (WAL) lines."""

from pyspark.sql import DataFrame, SparkSession

from postbag.functions import json
from postbag.jobs import ingest
from postbag.operators import wal
from postbag.sources.scratch import new_scratch_path
from postbag.sources.tables import load

CRATE_COLUMNS = {
    "state": json.as_string,
    "weight_g": json.as_long,
    "note": json.as_string,
    "fragile": json.as_boolean,
}


def ingest_wal_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write changes per source table, quarantine invalid lines, and return each line's status."""
    store = store or new_scratch_path(spark)
    lines = load(spark, data_dir, "wal_lines")
    return ingest.ingest_wal_lines(lines, f"{store}/changes", f"{store}/quarantine")


def fold_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of the crates table by merging partial updates."""
    crates = wal.merge_partial_updates(
        load(spark, data_dir, "wal_lines"), "crates", CRATE_COLUMNS
    )
    return crates.withColumnRenamed("row_id", "crate_id")
