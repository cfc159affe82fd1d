"""Tests that order-independent streams converge to the same state across batching and restarts."""

from collections import Counter
from dataclasses import replace

import pytest

from postbag import schemas
from postbag.sources.ledger import Ledger
from postbag.sources.versions import MergedTable
from postbag.streaming import monitors, views
from postbag.streaming.joined import ParentJoinView
from postbag.streaming.runner import Run
from postbag.streaming.transactions import TransactionBuffer
from tests.support import (
    add_parquet_file,
    to_multiset,
    change,
    crash,
    event,
    make_df,
    march_utc,
    values,
)


@pytest.fixture
def store(tmp_path):
    return f"{tmp_path}/store"


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return f"{tmp_path}/source"


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", files_per_batch=1)


def test_views_are_readable_with_empty_source(spark, source, store, run):
    for view_cls in (views.LatestEvents, monitors.FeedHealth):
        run_config = Run(f"{run.checkpoint}/{view_cls.__name__}")
        assert (
            view_cls(spark, f"{store}/{view_cls.__name__}")
            .follow(source, run_config)
            .isEmpty()
        )


def test_late_change_does_not_restore_deleted_row(spark, source, store, run):
    base = make_df(spark, schemas.ACCOUNTS, [(1,)])
    replica = views.Replica(spark, store, "account_id")
    add_parquet_file(source, schemas.ACCOUNT_CHANGES, [change(9, "D", 1)])
    replica.follow(base, source, run)
    replica.table.compact()
    add_parquet_file(
        source, schemas.ACCOUNT_CHANGES, [change(5, "U", 1), change(6, "U", 2)]
    )
    assert values(replica.follow(base, source, run), "account_id") == [2]


def test_replica_applies_only_changes_after_snapshot_lsn(spark, source, store, run):
    base = make_df(spark, schemas.ACCOUNTS, [(1, "new")])
    changes = [
        change(5, "U", 1, after_holder="old"),
        change(6, "I", 2),
        change(7, "I", 3),
    ]
    add_parquet_file(source, schemas.ACCOUNT_CHANGES, changes)
    replica = views.Replica(spark, store, "account_id").follow(
        base, source, run, after_lsn=6
    )
    assert to_multiset(replica, "account_id", "holder") == Counter(
        [(1, "new"), (3, None)]
    )


def test_parent_change_propagates_only_to_current_children(spark, source, store, run):
    orphans = [(1, "", 9), (2, "", 9)]
    base = make_df(spark, "account_id bigint, holder string, parent_id bigint", orphans)
    view = ParentJoinView(spark, store, "account_id", "parent_id", ["holder"])

    def apply_and_get_parents(*changes):
        add_parquet_file(source, schemas.ACCOUNT_CHANGES, changes)
        children = (
            view.follow(base, source, run)
            .filter("account_id < 9")
            .orderBy("account_id")
        )
        return [(row.parent_found, row.parent_holder) for row in children.collect()]

    assert apply_and_get_parents(change(5, "I", 9, after_holder="a")) == [
        (True, "a"),
        (True, "a"),
    ]
    self_reference = change(6, "U", 2, after_holder="own", after_parent_id=2)
    assert apply_and_get_parents(self_reference, change(4, "D", 9)) == [
        (True, "a"),
        (True, "own"),
    ]
    assert apply_and_get_parents(change(7, "D", 9, after_holder="b")) == [
        (False, None),
        (True, "own"),
    ]


def test_late_change_splits_validity_interval_and_renumbers_later_versions(
    spark, source, store, run
):
    base = make_df(spark, schemas.ACCOUNTS, [(1,)])
    history = views.History(spark, store, "account_id")
    for batch in ([10, 20], [40, 50], [60], [30]):
        add_parquet_file(
            source, schemas.ACCOUNT_CHANGES, [change(lsn, "U", 1) for lsn in batch]
        )
    lsn_bounds = [None, 10, 20, 30, 40, 50, 60, None]
    versions = to_multiset(
        history.follow(base, source, run), "version_no", "from_lsn", "to_lsn"
    )
    assert versions == Counter(zip(range(1, 8), lsn_bounds, lsn_bounds[1:]))


def test_transaction_is_buffered_across_runs_until_complete(spark, source, store, run):
    first_change, second_change = (
        change(lsn, "U", 1, tx_id=7, tx_size=2) for lsn in (1, 2)
    )
    tx_buffer = TransactionBuffer(spark, store, schemas.ACCOUNT_CHANGES)
    add_parquet_file(
        source, schemas.ACCOUNT_CHANGES, [first_change, first_change, change(3, "U", 1)]
    )
    tx_buffer.follow(source, run)
    assert (values(tx_buffer.held(), "lsn"), values(tx_buffer.released(), "lsn")) == (
        [1],
        [3],
    )

    add_parquet_file(source, schemas.ACCOUNT_CHANGES, [second_change])
    with crash(Ledger, "append_new", after=True):
        tx_buffer.follow(source, run)
    assert values(tx_buffer.follow(source, run), "released") == [True, True]
    assert (values(tx_buffer.held(), "lsn"), values(tx_buffer.released(), "lsn")) == (
        [],
        [1, 2, 3],
    )
    assert tx_buffer.tidy() == [] and spark.read.parquet(f"{store}/held/0*").isEmpty()


def test_alerts_track_deliveries_and_are_retracted_for_on_time_delivery(
    spark, source, store, run
):
    alerts = monitors.DeliveryAlerts(spark, store)
    deliveries_path = f"{source}-deliveries"

    def deliver_and_get_alerts(event_id, minute):
        add_parquet_file(
            deliveries_path,
            schemas.DELIVERY_LEDGER,
            [("a", event_id, march_utc(1, minutes=minute))],
        )
        return dict(
            to_multiset(
                alerts.follow(source, deliveries_path, run), "event_id", "alert"
            ).elements()
        )

    add_parquet_file(source, schemas.EVENT_FEED, [event(1, 1), event(2, 2)])
    assert deliver_and_get_alerts(99, minute=15) == {}
    with crash(MergedTable, "merge"):
        deliver_and_get_alerts(99, minute=16)
    assert deliver_and_get_alerts(1, minute=16) == {1: "late", 2: "overdue"}
    assert deliver_and_get_alerts(2, minute=15) == {1: "late"}


def test_pending_events_are_stored_once_and_stale_entries_do_not_alert(
    spark, source, store, run
):
    alerts = monitors.DeliveryAlerts(spark, store)
    deliveries_path = f"{source}-deliveries"
    add_parquet_file(deliveries_path, schemas.DELIVERY_LEDGER, [])
    for start_id in (0, 10, 20):
        rows = [
            event(n, n, received_at=march_utc(1, hours=5))
            for n in range(start_id, start_id + 10)
        ]
        add_parquet_file(source, schemas.EVENT_FEED, rows)
    alerts.follow(source, deliveries_path, run)
    assert (
        spark.read.parquet(f"{store}/waiting", recursiveFileLookup=True).count() == 30
    )

    add_parquet_file(source, schemas.EVENT_FEED, [event(98, 0), event(99, 1)])
    add_parquet_file(
        deliveries_path,
        schemas.DELIVERY_LEDGER,
        [("a", 0, march_utc(1)), ("a", 2, march_utc(1))],
    )
    add_parquet_file(
        deliveries_path, schemas.DELIVERY_LEDGER, [("a", 99, march_utc(1, hours=2))]
    )
    add_parquet_file(
        deliveries_path, schemas.DELIVERY_LEDGER, [("a", 99, march_utc(2))]
    )
    overdue = [
        (1, march_utc(1, minutes=15)),
        *((n, march_utc(1, hours=5.25)) for n in range(3, 30)),
    ]
    assert to_multiset(
        alerts.follow(source, deliveries_path, run), "event_id", "due_at"
    ) == Counter(overdue)
