"""Ingest raw input, storing valid records and quarantining invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    when,
)

from postbag import schemas
from postbag.operators import quality, wal
from postbag.operators.events import get_first_arrivals
from postbag.operators.invoices import parse_invoices
from postbag.operators.picks import first_per_key
from postbag.schemas import EVENT_KEY
from postbag.sources.ledger import LSN_BLOCK_SIZE, Ledger
from postbag.sources.scratch import Scratch, materialize
from postbag.sources.versions import VersionedTable

TYPED_MEMBERS = ["lsn", "table_name", "op", "row_id", "committed_at"]

_QUARANTINE_VERDICTS = ("malformed", "invalid")


def wal_change_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return the ledger of changes parsed from raw WAL lines, partitioned by source table."""
    return Ledger(
        spark, path, schemas.WAL_CHANGES, ["lsn"], LSN_BLOCK_SIZE, folders=["table"]
    )


def store_wal_lines(
    lines_df: DataFrame, changes_path: str, quarantine_path: str
) -> None:
    """Store the changes parsed from raw WAL lines and quarantine malformed or invalid lines.

    Only the first valid line per LSN is kept, including across runs. Writes are idempotent.
    """
    with Scratch(lines_df.sparkSession) as scratch:
        _store_parsed_lines(
            scratch.keep(_parse_wal_lines(lines_df)), changes_path, quarantine_path
        )


def ingest_wal_lines(
    lines_df: DataFrame, changes_path: str, quarantine_path: str
) -> DataFrame:
    """Like `store_wal_lines`, but also return each line's verdict and typed fields.

    A valid line is marked 'accepted' if it is the line stored for its LSN, and 'repeat' otherwise.
    """
    verdict = col("verdict")
    parsed_df = materialize(_parse_wal_lines(lines_df))
    _store_parsed_lines(parsed_df, changes_path, quarantine_path)

    is_valid = verdict == "sound"
    stored_df = wal_change_ledger(lines_df.sparkSession, changes_path).near(
        parsed_df.filter(is_valid)
    )
    accepted_df = stored_df.select("line_no", lit(True).alias("accepted"))
    final_verdict = (
        when(col("accepted"), "accepted").when(is_valid, "repeat").otherwise(verdict)
    )
    return parsed_df.join(accepted_df, "line_no", "left").select(
        "line_no", final_verdict.alias("verdict"), *TYPED_MEMBERS
    )


def validate_and_store_events(
    events_df: DataFrame, opt_in_df: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid events to a clean table and quarantine the rest with their validation results.

    Returns both tables. Every event appears in exactly one of them.
    """
    spark = events_df.sparkSession
    is_valid = col("is_valid")
    with Scratch(spark) as scratch:
        checked_df = scratch.keep(quality.validate_events(events_df, opt_in_df))
        quarantine_df = VersionedTable(spark, quarantine_path).replace(
            checked_df.filter(~is_valid)
        )
        valid_df = checked_df.filter(is_valid).select(*events_df.columns)
        return VersionedTable(spark, clean_path).replace(valid_df), quarantine_df


def store_invoices(feed_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Append a feed's invoices to the typed `invoices` and `lines` tables under `path`; return both.

    Invalid invoices are written in full to `quarantine` with a `reason`. Writes are idempotent, and
    an invoice is written only after its line items.
    """
    spark = feed_df.sparkSession
    is_invoice = col("event_type").startswith("invoice.")
    # A non-invoice row may be an event's first arrival, so keep it but avoid shuffling its content.
    content_columns = {
        name: when(is_invoice, col(name)) for name in ("payload", "headers")
    }
    events_df = get_first_arrivals(feed_df.withColumns(content_columns)).filter(
        is_invoice
    )

    def append_to_ledger(name: str, df: DataFrame, *extra_keys: str) -> DataFrame:
        ledger = Ledger(spark, f"{path}/{name}", df.schema, [*EVENT_KEY, *extra_keys])
        ledger.append_new(df)
        return ledger.read()

    with Scratch(spark) as scratch:
        parsed_df = scratch.keep(parse_invoices(events_df))
        append_to_ledger(
            "quarantine",
            parsed_df.filter(isnotnull("reason")).select(*events_df.columns, "reason"),
        )
        valid_df = parsed_df.filter(isnull("reason"))
        line_items_df = valid_df.select(
            *EVENT_KEY, posexplode("lines").alias("place", "line")
        ).select(*EVENT_KEY, (col("place") + 1).alias("line_no"), "line.*")
        stored_lines_df = append_to_ledger("lines", line_items_df, "line_no")
        invoices_df = valid_df.select(
            *EVENT_KEY, "entity_id", "event_type", "occurred_at", "amount_cents"
        )
        return append_to_ledger("invoices", invoices_df), stored_lines_df


def _parse_wal_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line's verdict, with parsed fields only if valid and raw text only if quarantined."""
    verdict = col("verdict")
    return wal.parse_lines(lines_df).select(
        "line_no",
        "file_name",
        verdict,
        when(verdict.isin(*_QUARANTINE_VERDICTS), col("line")).alias("line"),
        *(
            when(verdict == "sound", col(name)).alias(name)
            for name in [*TYPED_MEMBERS, "row"]
        ),
    )


def _store_parsed_lines(
    parsed_df: DataFrame, changes_path: str, quarantine_path: str
) -> None:
    spark = parsed_df.sparkSession
    verdict = col("verdict")
    invalid_df = parsed_df.filter(verdict.isin(*_QUARANTINE_VERDICTS)).select(
        "file_name", "line_no", "line", verdict
    )
    Ledger(
        spark, quarantine_path, invalid_df.schema, ["line_no"], LSN_BLOCK_SIZE
    ).append_new(invalid_df)

    valid_df = parsed_df.filter(verdict == "sound").drop("verdict", "line")
    changes_df = first_per_key(valid_df, ["lsn"], ["line_no"])
    wal_change_ledger(spark, changes_path).append_new(
        changes_df.withColumn("table", _safe_partition_name(col("table_name"))),
        valid_df,
        position="line_no",
    )


def _safe_partition_name(table_name: Column) -> Column:
    """Return the table name if it is safe on all file systems, otherwise a hash of the name."""
    is_safe = table_name.rlike(r"\A[A-Za-z0-9][\w.]{0,99}\z")
    return when(is_safe, table_name).otherwise(concat(lit("md5-"), md5(table_name)))
