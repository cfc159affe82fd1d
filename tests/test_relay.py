"""Tests for exactly-once delivery, failure recovery and graceful shutdown of relays."""

import os
import signal
import threading
import uuid
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import product

import pytest

from postbag import schemas
from postbag.operators.events import header_count
from postbag.session import overridden
from postbag.streaming import fan_out, ordering
from postbag.streaming.runner import Run, StopRequest, read_stream, run_batches
from tests.support import (
    add_parquet_file,
    to_multiset,
    event,
    make_df,
    march_utc,
    values,
)

# The third file has only a duplicate ID with a newer timestamp; the fourth, only a very late event.
FILES = [
    [
        event(1, 1, headers={"x": "1"}),
        event(2, 2),
        event(3, 1, producer="b"),
        event(4, 1),
    ],
    [event(5, 2_500_000, occurred_at=march_utc(5)), event(6, 2)],
    [event(7, 1, occurred_at=march_utc(28))],
    [event(8, 4, occurred_at=march_utc(1, days=-9000))],
]
FIRST_OFFSETS = [1, 2, 3, 5, 8]


@pytest.fixture
def source(tmp_path):
    for rows in FILES:
        add_parquet_file(tmp_path / "source", schemas.EVENT_FEED, rows)
    return f"{tmp_path}/source"


@pytest.fixture
def ledger(tmp_path):
    return f"{tmp_path}/ledger"


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", files_per_batch=1)


@pytest.fixture
def small_ordered_files(spark):
    with overridden(spark, {ordering.ROWS_PER_FILE_KEY: "150"}):
        yield


def with_fresh_checkpoint(run_config):
    return Run(f"{run_config.checkpoint}-new", files_per_batch=3)


def sum_report_columns(report):
    return {
        name: sum(values(report, name)) for name in report.columns if name != "producer"
    }


def count_source_rows_read(spark, job, run_config):
    """Run the job and return its queries' total input rows, counting every scan of a batch."""
    queries = {}

    def record_active_queries(_):
        queries.update({query.id: query for query in spark.streams.active})

    job(replace(run_config, after_batch=record_active_queries))
    return sum(
        progress.numInputRows
        for query in queries.values()
        for progress in query.recentProgress
    )


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def make_opt_in_df(spark, *teams):
    opt_in_rows = [(producer, None, team) for producer in "ab" for team in teams]
    return make_df(spark, schemas.HEADER_OPT_IN, opt_in_rows)


def test_failed_inbox_does_not_block_others_and_catches_up(
    spark, source, run, tmp_path
):
    opt_in_rows = [
        ("a", None, "first"),
        ("a", "thing.changed", "second"),
        ("b", None, "second"),
    ]
    subscriptions = make_df(spark, schemas.HEADER_OPT_IN, opt_in_rows)
    run = Run(run.checkpoint)
    blocking_file = tmp_path / fan_out.team_dir_name("first")
    blocking_file.touch()
    with pytest.raises(ExceptionGroup, match="first"):
        fan_out.fan_out(source, subscriptions, str(tmp_path), run)
    second_inbox = fan_out.get_inbox(spark, str(tmp_path), "second").read()
    assert values(second_inbox, "feed_offset") == FIRST_OFFSETS

    blocking_file.unlink()
    for rerun_config in (run, with_fresh_checkpoint(run)):
        inboxes = fan_out.fan_out(source, subscriptions, str(tmp_path), rerun_config)
        assert to_multiset(inboxes, "team") == Counter({("first",): 4, ("second",): 5})
    headers = {
        row.team: row.headers for row in inboxes.filter("feed_offset = 1").collect()
    }
    assert headers == {"first": None, "second": {"x": "1"}}


def test_fan_out_reads_feed_once_for_all_teams(spark, source, run, tmp_path):
    job = partial(
        fan_out.fan_out, source, make_opt_in_df(spark, "x", "y", "z"), str(tmp_path)
    )
    assert count_source_rows_read(spark, job, replace(run, files_per_batch=2)) == sum(
        map(len, FILES)
    )
    assert count_source_rows_read(spark, job, run) == 0
    assert is_cache_empty(spark)


def test_inbox_recovers_independently_after_mid_stream_failure(
    spark, source, run, tmp_path
):
    job = partial(
        fan_out.fan_out, source, make_opt_in_df(spark, "x", "y"), str(tmp_path)
    )
    blocking_file = tmp_path / fan_out.team_dir_name("x") / "_temporary"
    with pytest.raises(ExceptionGroup, match=r"\['x'\]"):
        job(replace(run, after_batch=lambda _: blocking_file.touch()))
    inboxes = {team: fan_out.get_inbox(spark, str(tmp_path), team) for team in "xy"}
    assert values(inboxes["x"].read(), "feed_offset") == [1, 2, 3]
    assert values(inboxes["y"].read(), "feed_offset") == FIRST_OFFSETS

    run = replace(run, files_per_batch=None)
    with pytest.raises(ExceptionGroup, match=r"\['x'\]"):
        job(run)
    blocking_file.unlink()
    assert to_multiset(job(run), "team", "feed_offset") == Counter(
        product("xy", FIRST_OFFSETS)
    )


def test_fan_out_backfills_new_and_resubscribed_teams(spark, source, run, tmp_path):
    run = replace(run, files_per_batch=None)
    fan_out.fan_out(source, make_opt_in_df(spark, "x", "y"), str(tmp_path), run)
    add_parquet_file(source, schemas.EVENT_FEED, [event(9, 9)])
    fan_out.fan_out(source, make_opt_in_df(spark, "x"), str(tmp_path), run)
    inboxes = fan_out.fan_out(
        source, make_opt_in_df(spark, "x", "y", "z"), str(tmp_path), run
    )
    assert to_multiset(inboxes, "team", "feed_offset") == Counter(
        product("xyz", [*FIRST_OFFSETS, 9])
    )


def test_fan_out_handles_null_keys_and_duplicates(spark, run, tmp_path):
    rows = [
        event(1, None),
        event(2, None),
        event(3, 1, producer=None),
        event(4, 1, payload=None),
    ]
    rows += [event(5, 2, event_type=None), event(6, 1, producer="")]
    add_parquet_file(tmp_path / "odd", schemas.EVENT_FEED, rows * 2)
    opt_in_rows = [
        ("a", "thing.changed", "x"),
        ("a", None, "x"),
        ("", None, ""),
        ("a", None, None),
    ]
    subscriptions = make_df(
        spark, schemas.HEADER_OPT_IN, [*opt_in_rows * 2, (None, None, "y")]
    )
    inboxes = fan_out.fan_out(f"{tmp_path}/odd", subscriptions, str(tmp_path), run)
    assert to_multiset(inboxes, "team", "feed_offset", header_count()) == Counter(
        [("x", 1, 0), ("x", 4, 0), ("x", 5, None), ("", 6, None)]
    )


def test_sigterm_stops_gracefully_after_in_flight_batch(spark, source, run):
    completed_batches, queries = [], []

    def process_batch(batch_df, batch_id):
        if batch_id == 1:
            queries.extend(spark.streams.active)
            os.kill(os.getpid(), signal.SIGTERM)
            threading.Event().wait(1)
        completed_batches.append((batch_id, batch_df.count()))

    with run.stop.on_signals():
        run_batches(
            read_stream(spark, source, schemas.EVENT_FEED, run), process_batch, run
        )
    assert completed_batches == [(0, 4), (1, 2)]
    assert [query.exception() for query in queries] == [None]

    resume_config = replace(run, stop=StopRequest())
    run_batches(
        read_stream(spark, source, schemas.EVENT_FEED, resume_config),
        process_batch,
        resume_config,
    )
    assert completed_batches[2:] == [(2, 1), (3, 1)]
