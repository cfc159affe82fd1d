"""Tests for change log (CDC) and snapshot invariants."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from postbag import schemas
from postbag.operators import changes, history, snapshots
from postbag.plans import accounts
from postbag.sources.tables import load
from tests.support import (
    to_multiset,
    change,
    connect_duckdb,
    make_df,
    march_utc,
    values,
)

KEY = "account_id"
PAIRS_SCHEMA = "k bigint, a string, b string"


@pytest.fixture
def old(spark, odd_folder):
    return load(spark, odd_folder, "accounts_old")


@pytest.fixture
def new(spark, odd_folder):
    return load(spark, odd_folder, "accounts_new")


def replay_log(base_df, log_df):
    return changes.apply_changes(base_df, changes.get_latest_changes(log_df, KEY), KEY)


def test_applying_diff_reproduces_new_snapshot(old, new):
    diff_df = snapshots.diff_snapshots(old, new, KEY)
    assert to_multiset(changes.apply_changes(old, diff_df, KEY)) == to_multiset(new)


def test_diff_of_identical_snapshots_is_empty(old):
    assert snapshots.diff_snapshots(old, old, KEY).isEmpty()


def test_diff_detects_updates_only_in_compared_columns(spark):
    before_df = make_df(spark, PAIRS_SCHEMA, [(1, "x", "x"), (2, "x", "x")])
    after_df = make_df(spark, PAIRS_SCHEMA, [(1, None, "x"), (2, "x", None)])
    assert values(
        snapshots.diff_snapshots(before_df, after_df, "k", compared=["a"]), "k"
    ) == [1]


@pytest.mark.parametrize(
    "keys, complaint", [([1, None], "null key"), ([1, 1], "repeated key 1")]
)
def test_diff_rejects_null_or_duplicate_keys_in_either_snapshot(spark, keys, complaint):
    valid_df = make_df(spark, PAIRS_SCHEMA, [(1,)])
    invalid_df = make_df(spark, PAIRS_SCHEMA, zip(keys))
    for snapshot_pair in [(valid_df, invalid_df), (invalid_df, valid_df)]:
        with pytest.raises(ValueError, match=complaint):
            snapshots.diff_snapshots(*snapshot_pair, "k")


def test_log_replay_is_idempotent_and_incremental(spark, odd_folder, old):
    log_df = load(spark, odd_folder, "account_changes")
    in_first_batch = col("lsn") < 150
    replayed_df = replay_log(old, log_df)
    assert to_multiset(replay_log(replayed_df, log_df)) == to_multiset(replayed_df)
    assert to_multiset(
        replay_log(
            replay_log(old, log_df.filter(in_first_batch)),
            log_df.filter(~in_first_batch),
        )
    ) == to_multiset(replayed_df)


def test_complete_log_has_no_chain_breaks_and_supports_compaction_and_rollback(spark):
    base_df = make_df(spark, schemas.ACCOUNTS, [(1, "x"), (2, "y")])
    change_rows = [
        change(1, "U", 1, before_holder="x", after_holder=""),
        change(2, "D", 2, before_holder="y"),
        change(3, "I", 2, after_holder="y"),
        change(4, "I", 3),
        change(5, "I", 4),
        change(6, "D", 4),
    ]
    log_df = make_df(spark, schemas.ACCOUNT_CHANGES, change_rows)
    final_df = replay_log(base_df, log_df)
    compacted_df = changes.compact_changes(log_df, KEY)
    assert history.find_change_chain_breaks(base_df, log_df, KEY).isEmpty()
    assert to_multiset(compacted_df, KEY, "op") == Counter([(1, "U"), (3, "I")])
    assert to_multiset(
        changes.apply_changes(base_df, compacted_df, KEY)
    ) == to_multiset(final_df)
    rolled_back_df = changes.roll_back_changes(
        final_df, log_df, KEY, march_utc(1), march_utc(2)
    )
    assert to_multiset(rolled_back_df, *base_df.columns) == to_multiset(base_df)


def test_digests_detect_data_changes_and_ignore_row_order(spark):
    original = [(1, "x", None), (2, "y", "z")]
    variants = [
        original[::-1],
        [(1, None, "x"), (2, "y", "z")],
        [(1, "x", ""), (2, "y", "z")],
        [(1, "x", "null"), (2, "y", "z")],
        [(1, "y", None), (2, "x", "z")],
        [(1, "x", None), (2, "yz", "")],
        [(1, "x ", None), (2, "y", "z")],
        original[:1],
        [],
    ]

    def compute_digests(ranges):
        rows = [
            (1000 * n + k, a, b)
            for n, range_rows in enumerate(ranges)
            for k, a, b in range_rows
        ]
        return snapshots.compute_range_digests(make_df(spark, PAIRS_SCHEMA, rows), "k")

    comparison_df = snapshots.compare_digests(
        compute_digests([original] * len(variants)), compute_digests(variants)
    )
    expected = Counter((1000 * n, n == 0) for n in range(len(variants)))
    assert to_multiset(comparison_df, "range_start", "in_sync") == expected


def test_range_checksums_match_row_level_comparison(spark, sample_folder):
    expected = connect_duckdb(sample_folder).sql("""
        SELECT account_id // 1000 * 1000, count(o.account_id), count(n.account_id),
               bool_and(o IS NOT DISTINCT FROM n)
        FROM accounts_old o FULL JOIN accounts_new n USING (account_id) GROUP BY 1
        """)
    ranges_df = accounts.range_checksums(spark, sample_folder).drop(
        "old_digest", "new_digest"
    )
    assert to_multiset(ranges_df) == Counter(expected.fetchall())
