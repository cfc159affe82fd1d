"""Document filtering and deduplication by id, avoiding a full shuffle of the text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct

from postbag.llm.lookups import lookup_wide_rows
from postbag.session import can_broadcast
from postbag.sources.scratch import materialize


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `excluded_df`. Rows with a null id are kept."""
    _, remaining_df = _split_by_ids(
        docs, materialize(excluded_df.select("doc_id").distinct())
    )
    return remaining_df


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, keeping all rows with a null id.

    Only rows with duplicate ids are compared, so a table with unique ids is returned unchanged.
    """
    id_counts_df = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids_df = materialize(
        id_counts_df.filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids_df.count() == 0:
        return docs
    duplicates_df, remaining_df = _split_by_ids(docs, duplicate_ids_df)
    return remaining_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def _split_by_ids(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (matched, unmatched) rows by `doc_id`. `ids_df` must be materialized and distinct."""
    if can_broadcast(ids_df):
        broadcast_df = broadcast(ids_df)
        condition = docs["doc_id"] == ids_df["doc_id"]
        return docs.join(broadcast_df, condition, "left_semi"), docs.join(
            broadcast_df, condition, "left_anti"
        )
    nested_df = docs.select("doc_id", struct("*").alias("row"))
    flagged_df = lookup_wide_rows(nested_df, ids_df.withColumn("listed", lit(True)))
    is_matched = isnotnull("listed")
    return flagged_df.filter(is_matched).select("row.*"), flagged_df.filter(
        ~is_matched
    ).select("row.*")
