"""Tests for batch job outputs, idempotency and crash recovery."""

import json
import re
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, expr, to_json

from postbag import schemas
from postbag.jobs import erasure, ingest, publish, upkeep
from postbag.operators import changes, delivery
from postbag.operators.events import get_first_arrivals
from postbag.plans import accounts, calendar, deliveries, expected_sql, feed, outboxes
from postbag.sources.ledger import Ledger
from postbag.sources.tables import load
from postbag.sources.versions import VersionedTable
from tests.support import (
    assert_equals_sql,
    to_multiset,
    change,
    crash,
    event,
    make_df,
    march_utc,
    values,
)

KEY = "account_id"


@pytest.fixture
def store(tmp_path):
    return str(tmp_path)


def read_stored_table(spark, store, name):
    return VersionedTable(spark, f"{store}/{name}").read()


def event_multiset(events):
    columns = [*schemas.EVENT_COLUMNS, "feed_offset", "received_at", "tx_id"]
    return to_multiset(events, *columns, to_json("headers"))


def line(line_no, lsn, table="crates", row='{"state": "new"}'):
    fields = {
        "lsn": lsn,
        "at": "2025-03-01T00:00:00Z",
        "op": "I",
        "table": table,
        "id": 1,
    }
    return line_no, "seg-0", json.dumps(fields).replace("}", f', "row": {row}}}')


def test_publish_is_exactly_once_after_crash(spark, store):
    timestamp = march_utc(1)
    rows = [
        (1, 1, "t", timestamp, None, '{"x": 1}'),
        (2, None, None, timestamp),
        (3, 1, "t", timestamp),
    ]
    args = (
        {"a": make_df(spark, schemas.BILLING_OUTBOX, rows)},
        make_df(spark, schemas.HEADER_OPT_IN, [("a", "t")]),
        f"{store}/ledger",
        f"{store}/quarantine",
        make_df(spark, schemas.DELIVERY_LEDGER, [("a", 3), ("b", 1)]),
    )
    with crash(Ledger, "append_new", after=True):
        publish.publish_outboxes(*args)
    assert values(publish.publish_outboxes(*args), "event_id") == [1]
    assert publish.publish_outboxes(*args).isEmpty()

    [envelope] = spark.read.parquet(f"{store}/ledger").collect()
    assert envelope.headers == {"x": "1"}
    quarantine = spark.read.parquet(f"{store}/quarantine")
    assert to_multiset(quarantine, "event_id", "reason") == Counter(
        [(2, "missing_entity,missing_type")]
    )


def test_purge_recovers_from_crash_between_writes(spark, odd_folder, store):
    with crash(VersionedTable, "replace"):
        outboxes.purge_delivered(spark, odd_folder, store=store)
    result = outboxes.purge_delivered(spark, odd_folder, store=store)
    assert_equals_sql(result, expected_sql("purge_delivered"), odd_folder)

    original = load(spark, odd_folder, "shipping_outbox")
    archive = spark.read.parquet(f"{store}/archive/shipping").select(*original.columns)
    assert to_multiset(archive) + to_multiset(
        read_stored_table(spark, store, "outbox/shipping")
    ) == to_multiset(original)


def test_purge_with_earlier_cutoff_does_not_restore_archived_rows(
    spark, odd_folder, store
):
    first_result = to_multiset(outboxes.purge_delivered(spark, odd_folder, store=store))
    assert (
        to_multiset(
            outboxes.purge_delivered(
                spark, odd_folder, before=march_utc(6), store=store
            )
        )
        == first_result
    )


def test_ingest_partitions_by_table_and_deduplicates(spark, store, tmp_path):
    # The truncated line is synthetic test data.
    truncated_line = (3, "seg-0", "{")
    first_batch = [
        line(1, 10, row='{"price": 0.10, "new": [null]}'),
        line(2, 11, "../x"),
        truncated_line,
    ]
    paths = f"{store}/changes", f"{store}/quarantine"
    ingest.ingest_wal_lines(make_df(spark, schemas.WAL_LINES, first_batch), *paths)
    second_batch = make_df(
        spark,
        schemas.WAL_LINES,
        [*first_batch, line(4, 10, "racks"), line(5, 12, "racks")],
    )
    verdicts = (
        ingest.ingest_wal_lines(second_batch, *paths).orderBy("line_no").collect()
    )

    expected = ["accepted", "accepted", "malformed", "repeat", "accepted"]
    assert [row.verdict for row in verdicts] == expected
    assert values(spark.read.parquet(paths[0]), "lsn") == [10, 11, 12]
    assert len(list(tmp_path.glob("changes/table=*"))) == 3
    crates = spark.read.parquet(f"{store}/changes/table=crates")
    assert values(crates, "row") == ['{"price":0.10,"new":[null]}']
    quarantined = to_multiset(
        spark.read.parquet(paths[1]), "file_name", "line_no", "line", "verdict"
    )
    assert quarantined == Counter([("seg-0", 3, "{", "malformed")])


def test_validation_stores_every_event_intact_in_clean_or_quarantine(
    spark, odd_folder, store
):
    feed.validate_events(spark, odd_folder, store=store)
    clean, quarantine = (
        event_multiset(read_stored_table(spark, store, name))
        for name in ("clean", "quarantine")
    )
    assert clean and quarantine
    assert clean + quarantine == event_multiset(
        get_first_arrivals(load(spark, odd_folder, "event_feed"))
    )


def test_log_compaction_preserves_all_event_columns(spark, odd_folder, store):
    feed.compact_event_log(spark, odd_folder, store=store)
    events = get_first_arrivals(load(spark, odd_folder, "event_feed"))
    assert (
        Counter()
        < event_multiset(read_stored_table(spark, store, "log"))
        < event_multiset(events)
    )


def test_log_compaction_shuffles_payload_once(spark, odd_folder, store, capsys):
    with mock.patch.object(
        VersionedTable, "replace", lambda _, df: df.explain("formatted")
    ):
        upkeep.compact_log(
            load(spark, odd_folder, "event_feed"), calendar.RECENT_FROM, store
        )
    plan = capsys.readouterr().out
    shuffles = re.findall(
        r"\) Exchange\nInput.*: (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    assert [key for columns, key in shuffles if "payload" in columns] == ["event_id"]
    assert "SortAggregate" not in plan and "Broadcast" not in plan


def test_log_compaction_handles_nulls_and_duplicates(spark, store):
    recent = {"received_at": march_utc(25)}
    deleted = {"event_type": "thing.deleted"}
    cases = [
        (event(1, 1, producer=None), None),
        (event(2, 2, producer=None, payload=None), "latest"),
        (event(3, 1, producer=""), "latest"),
        (event(4, 1, entity_id=None), None),
        (event(5, 2, entity_id=None), "latest"),
        (event(6, 2, entity_id=2, **recent), None),
        (event(7, 3, entity_id=2, **deleted), None),
        (event(8, None, entity_id=3, **recent), "recent"),
        (event(9, 4, entity_id=3, **deleted), "tombstone"),
        (event(10, None, producer="b"), None),
        (event(11, 5, entity_id=4, event_type=None), None),
        (event(12, 6, entity_id=5, **recent), "recent"),
        (event(13, 7, entity_id=5, event_type=None), "latest"),
        (event(14, 8, entity_id=6), None),
        (event(15, 9, entity_id=6, received_at=None), None),
        (event(16, 2, producer="?"), "latest"),
        (event(17, 2, producer="??"), "latest"),
    ]
    events = make_df(spark, schemas.EVENT_FEED, [row for row, _ in cases] * 2)
    compacted = upkeep.compact_log(events, march_utc(22), store)
    assert compacted.dtypes == [*events.dtypes, ("kept_as", "string")]
    expected = [
        (row["producer"], row["feed_offset"], reason) for row, reason in cases if reason
    ]
    assert to_multiset(compacted, "producer", "feed_offset", "kept_as") == Counter(
        expected
    )


def test_second_sync_finds_no_changes(spark, odd_folder, store):
    accounts.sync_table(spark, odd_folder, store=store)
    assert not read_stored_table(spark, store, "log").isEmpty()
    replica = accounts.sync_table(spark, odd_folder, store=store)
    assert read_stored_table(spark, store, "log").isEmpty()
    assert to_multiset(replica.drop("last_op")) == to_multiset(
        load(spark, odd_folder, "accounts_new")
    )


def test_stored_repairs_reconcile_replica_with_source(spark, odd_folder, store):
    accounts.replica_drift(spark, odd_folder, store=store)
    change_log = load(spark, odd_folder, "account_changes")
    latest_changes = changes.get_latest_changes(
        change_log.filter(change_log.committed_at < calendar.NEW_SNAPSHOT_TIME), KEY
    )
    replica = changes.apply_changes(
        load(spark, odd_folder, "accounts_old"), latest_changes, KEY
    )
    repaired = changes.apply_changes(
        replica, read_stored_table(spark, store, "repairs"), KEY
    )
    assert to_multiset(repaired) == to_multiset(load(spark, odd_folder, "accounts_new"))


def test_ledger_rewrite_with_missing_event_is_not_committed(spark, store, tmp_path):
    ledger = make_df(
        spark,
        schemas.DELIVERY_LEDGER,
        [("a", n, march_utc(1)) for n in (1, 1, 2_000_000)],
    )
    compacted = upkeep.rewrite_ledger(ledger, store)
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/id_block=*")} == {
        "id_block=0",
        "id_block=2",
    }
    with mock.patch.object(delivery, "compact_ledger", return_value=compacted.limit(1)):
        with pytest.raises(ValueError, match="disagree"):
            upkeep.rewrite_ledger(ledger, store)
    assert values(VersionedTable(spark, store).read(), "event_id") == [1, 2_000_000]


def test_retry_queue_is_idempotent(spark, odd_folder, store):
    for _ in range(2):
        deliveries.retry_queue(spark, odd_folder, store=store)
    retries, dead_letters = (
        read_stored_table(spark, store, name) for name in ("retries", "dead_letters")
    )
    assert set(values(dead_letters, "decision")) == {"dead_letter"}
    assert_equals_sql(
        retries.union(dead_letters), expected_sql("retry_queue"), odd_folder
    )


def test_replay_files_are_sorted_by_entity_and_sequence(
    spark, sample_folder, store, tmp_path
):
    deliveries.replay_events(spark, sample_folder, store=store)
    rows = [
        (row["producer"], row["entity_id"], row["replay_seq"])
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert rows and rows == sorted(rows)


def test_redrive_stages_every_dead_letter_with_payload_and_latest_cause(
    spark, sample_folder, store
):
    def index_by_event_key(df):
        return {(row.producer, row.event_id): row for row in df.collect()}

    labelled_failures = deliveries.failure_causes(spark, sample_folder)
    last_failures = index_by_event_key(
        labelled_failures.orderBy("failed_at", "failure_id")
    )
    events = index_by_event_key(
        load(spark, sample_folder, "event_feed").orderBy(desc("feed_offset"))
    )
    dead_letters = index_by_event_key(
        deliveries.retry_queue(spark, sample_folder).filter("decision = 'dead_letter'")
    )
    expected = [
        (*key, last_failures[key].cause, events[key].payload if key in events else None)
        for key in dead_letters
    ]
    staged = deliveries.redrive_dead_letters(spark, sample_folder, store=store)
    assert expected and to_multiset(
        staged, "producer", "event_id", "cause", "payload"
    ) == Counter(expected)


def test_dead_letter_missing_from_feed_is_staged_without_event_data(spark, store):
    failures = make_df(
        spark, schemas.SEND_FAILURES, [(n, "a", 1, march_utc(1)) for n in range(5)]
    )
    events = make_df(spark, schemas.EVENT_FEED, [])
    ledger = make_df(spark, schemas.DELIVERY_LEDGER, [])
    staged = upkeep.stage_redrive(events, failures, ledger, store)
    assert to_multiset(staged, "event_id", "entity_id", "cause") == Counter(
        [(1, None, "(no message)")]
    )


def test_redrive_groups_dead_letters_by_root_cause(spark, store):
    # The messages are synthetic. The tens digit of each event ID identifies its root cause.
    last_failures = {
        10: (503, "disk full on /data/1"),
        11: (500, "Disk full"),
        20: (503, "TLS certificate expired"),
        30: (429, "slow down"),
        31: (429, "quota 7 used up"),
    }
    attempts = [
        (10 * event_id + n, "a", event_id, march_utc(1, hours=n), None, *failure)
        for event_id, last_failure in last_failures.items()
        for n, failure in enumerate([(None, "no answer")] * 4 + [last_failure])
    ]
    failures = make_df(spark, schemas.SEND_FAILURES, attempts)
    events = make_df(spark, schemas.EVENT_FEED, [])
    ledger = make_df(spark, schemas.DELIVERY_LEDGER, [])
    staged = upkeep.stage_redrive(events, failures, ledger, store)
    cause_pairs = to_multiset(staged, expr("event_id div 10"), "cause_id")
    assert (
        sorted(cause_pairs.values()) == [1, 2, 2]
        and len({cause for _, cause in cause_pairs}) == 3
    )


def test_erasure_recovers_from_crash_and_preserves_other_data(spark, odd_folder, store):
    with crash(VersionedTable, "replace", call=4):
        accounts.erase_deleted_accounts(spark, odd_folder, store)
    report = accounts.erase_deleted_accounts(spark, odd_folder, store)
    assert_equals_sql(report, expected_sql("erase_deleted_accounts"), odd_folder)
    assert accounts.erase_deleted_accounts(spark, odd_folder, store).isEmpty()

    before = load(spark, odd_folder, "event_feed")
    after = read_stored_table(spark, store, "event_feed")
    is_erased = col("feed_offset").isin(
        values(report.filter("table_name = 'event_feed'"), "row_key")
    )
    assert event_multiset(after.filter(~is_erased)) == event_multiset(
        before.filter(~is_erased)
    )
    assert to_multiset(after.drop("payload", "headers")) == to_multiset(
        before.drop("payload", "headers")
    )
    erased_values = to_multiset(after.filter(is_erased), "payload", to_json("headers"))
    assert set(erased_values) == {(None, "{}"), (None, None)}


def test_incomplete_erasure_is_not_committed(spark, odd_folder, store):
    with mock.patch.object(erasure, "_erased", lambda _, column: col(column)):
        with pytest.raises(ValueError, match="not erased"):
            accounts.erase_deleted_accounts(spark, odd_folder, store)
    assert not VersionedTable(spark, f"{store}/account_changes").exists()


def test_applying_published_changes_to_snapshot_yields_filtered_rows(spark, store):
    def make_status_update(lsn, account_id, before, after, balance):
        statuses = {"before_status": before, "after_status": after}
        return change(
            lsn, "U", account_id, tx_id=1, after_balance_cents=balance, **statuses
        )

    base = make_df(
        spark, schemas.ACCOUNTS, [(1, "x", "on"), (2, "x", None), (3, "x", "on")]
    )
    updates = [
        make_status_update(1, 1, "on", "off", 5),
        make_status_update(2, 2, None, "on", 6),
        make_status_update(3, 3, "on", "on", None),
    ]
    args = (
        make_df(spark, schemas.ACCOUNT_CHANGES, updates * 2),
        KEY,
        col("status") == "on",
    )
    for _ in range(2):
        snapshot, published = publish.publish_table(
            base, *args, ["balance_cents"], store
        )
    assert to_multiset(published) == Counter(
        [(1, 1, "D", 1, None, 2), (2, 2, "I", 1, 6, 2)]
    )
    change_log = published.withColumnRenamed("balance_cents", "after_balance_cents")
    assert to_multiset(changes.apply_changes(snapshot, change_log, KEY)) == Counter(
        [(2, 6), (3, None)]
    )
