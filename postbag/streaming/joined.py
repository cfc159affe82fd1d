"""A materialized parent-child self-join, maintained incrementally from the change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from postbag.operators.changes import row_image, get_latest_changes, logged_columns
from postbag.operators.picks import first_per_key
from postbag.operators.slices import sliced_join, filter_by_keys
from postbag.sources.scratch import Scratch
from postbag.sources.versions import MergedTable
from postbag.streaming.runner import Run, run_batches
from postbag.streaming.views import read_change_stream


class ParentJoinView:
    """A view that enriches each row with `parent_found` and `parent_cols` as `parent_<column>`.

    Each stored row carries its own LSN and its parent's, and the highest pair takes precedence.
    A batch is therefore a single idempotent upsert of the changed rows and their children.
    Stored rows unrelated to the batch are scanned but not shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        foreign_key: str,
        parent_cols: Sequence[str],
    ):
        self._key = key
        self._foreign_key = foreign_key
        self._shown = parent_cols
        self.table = MergedTable(spark, path, lambda df: self._newest(df, "parent_lsn"))

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        active_df = self.table.read().filter(~col("deleted"))
        return active_df.drop("last_lsn", "deleted", "parent_lsn")

    def follow(self, base_df: DataFrame, source: str, run: Run) -> DataFrame:
        """Merge the change files in `source`, bootstrapping from `base_df` if the view is new."""
        if not self.table.exists():
            initial_df = base_df.withColumns(
                {"last_lsn": lit(None).cast("long"), "deleted": lit(False)}
            )
            self.table.replace(self._joined(initial_df, initial_df))
        run_batches(
            read_change_stream(base_df, self._key, source, run), self._merge, run
        )
        return self.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        key, foreign_key = self._key, self._foreign_key
        with Scratch(batch_df.sparkSession) as scratch:
            changed_df = scratch.keep(
                get_latest_changes(batch_df, key).select(
                    key,
                    *row_image("after", logged_columns(batch_df)),
                    col("lsn").alias("last_lsn"),
                    (col("op") == "D").alias("deleted"),
                )
            )
            stored_df = self.table.unfolded().select(*changed_df.columns)
            # Stale versions of reparented rows also match, but their newer versions supersede them.
            children_df = filter_by_keys(
                stored_df, changed_df.select(key).toDF(foreign_key)
            )
            affected_df = scratch.keep(self._newest(changed_df.union(children_df)))
            parent_keys_df = scratch.keep(
                affected_df.select(foreign_key).toDF(key).distinct()
            )
            parents_df = self._newest(
                filter_by_keys(stored_df.union(changed_df), parent_keys_df)
            )
            self.table.merge(self._joined(affected_df, parents_df), batch_id)

    def _joined(self, df: DataFrame, parents_df: DataFrame) -> DataFrame:
        is_active = ~col("deleted")
        lookup_df = parents_df.select(
            col(self._key).alias(self._foreign_key),
            is_active.alias("parent_found"),
            *(
                when(is_active, col(name)).alias(f"parent_{name}")
                for name in self._shown
            ),
            col("last_lsn").alias("parent_lsn"),
        )
        joined_df = sliced_join(
            df, lookup_df, [self._foreign_key], self._key, how="left"
        )
        return joined_df.select(*df.columns, *lookup_df.columns[1:]).fillna(
            {"parent_found": False}
        )

    def _newest(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        order_by = [desc_nulls_last(name) for name in ("last_lsn", *tiebreakers)]
        return first_per_key(df, [self._key], order_by)
