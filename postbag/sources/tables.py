"""Readers for the standard tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from postbag import schemas

OUTBOX_TABLES = {"billing": "billing_outbox", "shipping": "shipping_outbox"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def load_outboxes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the outbox tables, keyed by producer."""
    return {
        producer: load(spark, data_dir, name)
        for producer, name in OUTBOX_TABLES.items()
    }


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)
