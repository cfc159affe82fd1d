"""Audit relay shutdowns and check that each slot had exactly one active relay."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from postbag.functions import utc
from postbag.operators.slices import (
    Slices,
    lead_struct,
    lookup_join,
    max_after,
    max_before,
    running_max,
    running_sum,
)
from postbag.schemas import EVENT_KEY


def audit_shutdowns(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each run's shutdown outcome, drain duration and delivery counts.

    `after_signal` counts events the run first delivered after its shutdown signal, and `sent_again`
    counts events that another run later redelivered.
    """
    deliveries = ledger.filter(col("run_id").isNotNull())
    delivery_times = deliveries.groupBy(*EVENT_KEY, "run_id").agg(
        F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at")
    )
    slices = Slices(deliveries, EVENT_KEY, ["run_id"])
    with_other_runs = slices.scan(
        delivery_times, below=max_before("last_at"), above=max_after("last_at")
    )
    run_deliveries = with_other_runs.select(
        "run_id",
        "event_id",
        "first_at",
        greatest("below", "above").alias("others_last_at"),
    )
    signals = runs.select("run_id", "signalled_at")
    delivery_counts = (
        lookup_join(
            run_deliveries, signals, ["run_id"], spread_by="event_id", like=deliveries
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("delivered"),
            count_if(col("first_at") > col("signalled_at")).alias("after_signal"),
            count_if(col("first_at") < col("others_last_at")).alias("sent_again"),
        )
    )
    outcome = (
        when(col("ended_at").isNull(), "running")
        .when(col("exit_code") == 0, "clean")
        .when(col("signalled_at").isNotNull(), "killed")
        .otherwise("crashed")
    )
    drain_us = utc.micros_between("signalled_at", "ended_at")
    return (
        runs.select("run_id", outcome.alias("outcome"), drain_us.alias("drain_us"))
        .join(delivery_counts, "run_id", "left")
        .fillna(0, ["delivered", "after_signal", "sent_again"])
    )


def find_coverage_violations(runs: DataFrame, now: datetime) -> DataFrame:
    """Find intervals in which a slot had no active relay ('gap') or more than one ('overlap').

    Runs that have not ended are treated as active until `now`. A run that starts exactly when
    another ends is not a violation.
    """
    timestamp = col("instant")
    writer_count = col("writers")
    run_boundaries = (
        runs.withColumn("ended_at", coalesce("ended_at", lit(now)))
        .filter(col("ended_at") > col("started_at"))
        .unpivot("slot_id", ["started_at", "ended_at"], "edge", "instant")
    )
    deltas = run_boundaries.groupBy("slot_id", "instant").agg(
        F.sum(when(col("edge") == "started_at", 1).otherwise(-1)).alias("step")
    )
    slices = Slices(run_boundaries, ["slot_id"], ["instant"])
    intervals = slices.scan(
        deltas, writers=running_sum("step"), until=lead_struct("instant")
    )
    violations = intervals.filter((writer_count != 1) & col("until").isNotNull())
    continues_overlap = (writer_count > 1) & (writer_count - col("step") > 1)
    return (
        slices.scan(
            violations, period_start=running_max(when(~continues_overlap, timestamp))
        )
        .groupBy("slot_id", "period_start")
        .agg(
            F.max("until.instant").alias("period_end"),
            when(F.max(writer_count) == 0, "gap").otherwise("overlap").alias("problem"),
            F.max(writer_count).alias("peak_writers"),
        )
    )
