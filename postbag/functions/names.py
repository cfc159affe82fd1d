"""Producer-qualified IDs in the format `producer:id`."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, left, length, substring_index


def qualify_id(producer_column: str, id_column: str) -> Column:
    """Concatenate the producer and ID into a `producer:id` string."""
    return concat_ws(":", producer_column, id_column)


def split_qualified_id(
    column: str, producer_column: str, id_column: str
) -> list[Column]:
    """Split a qualified ID into the named producer and ID columns. Producers may contain colons."""
    id_text = substring_index(column, ":", -1)
    return [
        left(column, length(column) - length(id_text) - 1).alias(producer_column),
        id_text.cast("bigint").alias(id_column),
    ]
