"""Tests for events, envelopes and deliveries, using small inputs with hand-computed results."""

from collections import Counter

from postbag import schemas
from postbag.operators import counters, delivery, events, headers, latency, outbox, runs
from tests.support import to_multiset, event, make_df, march_utc, values


def make_feed_df(spark, *rows):
    return make_df(spark, schemas.EVENT_FEED, rows)


def make_ledger_df(spark, *rows):
    return make_df(spark, schemas.DELIVERY_LEDGER, rows)


def test_dedupe_keeps_earliest_record_intact_and_is_idempotent(spark):
    feed_df = make_feed_df(
        spark,
        event(1, 5, occurred_at=march_utc(2), payload="later"),
        event(2, 5, payload=None),
        event(3, 5, payload="tied"),
        event(4, 5, producer="b"),
    )
    deduped_df = events.dedupe_events(feed_df)
    expected = Counter([("a", 2, None, 3), ("b", 4, "{}", 1)])
    assert (
        to_multiset(deduped_df, "producer", "feed_offset", "payload", "copies")
        == expected
    )
    assert values(events.dedupe_events(deduped_df.drop("copies")), "feed_offset") == [
        2,
        4,
    ]


def test_latest_state_excludes_tombstoned_entity_until_later_event(spark):
    feed_df = make_feed_df(
        spark,
        event(1, 2, event_type="thing.deleted"),
        event(2, 1),
        event(3, 3, entity_id=2, event_type="thing.deleted"),
        event(4, 4, entity_id=2),
    )
    assert values(events.latest_state(feed_df), "event_id") == [4]


def test_latest_state_supports_custom_columns(spark):
    log_df = make_df(
        spark, "k int, seq int, op string", [(1, 1, "I"), (1, 2, "D"), (2, 3, None)]
    )
    assert values(
        events.latest_state(log_df, ["k"], "seq", log_df.op == "D"), "seq"
    ) == [3]


def test_duplicates_conflict_on_empty_vs_null_but_not_on_header_order(spark):
    feed_df = make_feed_df(
        spark,
        event(1, 1, headers={"x": "1", "y": None}),
        event(2, 1, headers={"y": None, "x": "1"}),
        event(3, 2, headers={}, payload=None),
        event(4, 2, payload=""),
    )
    conflicts = to_multiset(
        events.find_conflicting_duplicates(feed_df), "event_id", "differing_columns"
    )
    assert conflicts == Counter([(2, "payload,headers")])


def test_event_stays_pending_despite_deliveries_for_higher_ids_or_other_producers(
    spark,
):
    feed_df = make_feed_df(spark, event(1, 1), event(2, 2))
    ledger_df = make_ledger_df(spark, ("a", 2, march_utc(1)), ("b", 1, march_utc(1)))
    assert values(delivery.pending_events(feed_df, ledger_df), "event_id") == [1]


def test_envelope_headers_are_null_without_opt_in_and_empty_without_context(
    spark, capsys
):
    context = '{"n": 1, "s": "x", "gone": null}'
    rows = [
        (1, 1, "in", march_utc(1), None, context),
        (2, 1, "out", march_utc(1), None, context),
    ]
    outboxes = {
        "a": make_df(spark, schemas.BILLING_OUTBOX, rows),
        "b": make_df(spark, schemas.SHIPPING_OUTBOX, [(3, 1, "in", march_utc(1))]),
    }
    opt_in_df = make_df(
        spark, schemas.HEADER_OPT_IN, [("a", "in"), ("a", "in"), ("b", "in"), ("a",)]
    )
    envelopes_df = outbox.build_envelope(outbox.outbox_events(outboxes), opt_in_df)
    envelopes_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    actual = [row.headers for row in envelopes_df.orderBy("event_id").collect()]
    assert actual == [{"n": "1", "s": "x"}, None, {}]


def test_reapply_opt_in_is_idempotent(spark):
    feed_df = make_feed_df(
        spark, event(1, 1, event_type="in"), event(2, 2, headers={"x": "1"})
    )
    opt_in_df = make_df(spark, schemas.HEADER_OPT_IN, [("a", "in")])
    contexts_df = make_df(spark, "producer string, event_id bigint, context string", [])
    corrected_df = headers.reapply_opt_in(feed_df, opt_in_df, contexts_df)
    assert values(corrected_df, "header_fix") == ["backfilled", "stripped"]
    assert values(
        headers.reapply_opt_in(corrected_df, opt_in_df, contexts_df), "header_fix"
    ) == ["kept", "kept"]


def test_id_gap_of_any_size_is_reported_as_one_row(spark):
    feed_df = make_feed_df(spark, event(1, 1), event(2, 2**62))
    ledger_df = make_ledger_df(
        spark, *[("a", event_id, march_utc(1)) for event_id in (0, 5, 5, 2**62 + 1)]
    )
    assert to_multiset(counters.find_id_gaps(feed_df, ledger_df)) == Counter(
        [("a", 2, 2**62 - 1, 2**62 - 2, 1)]
    )


def test_max_bigint_id_does_not_start_a_gap(spark):
    feed_df = make_feed_df(spark, event(1, 2**63 - 2), event(2, 2**63 - 1))
    assert counters.find_id_gaps(feed_df, make_ledger_df(spark)).isEmpty()


def test_finds_gaps_at_boundaries_of_long_contiguous_id_ranges(spark):
    event_ids = [*range(-128, -1), *range(0, 128), *range(192, 320), *range(321, 448)]
    feed_df = make_feed_df(spark, *(event(0, event_id) for event_id in event_ids))
    ledger_df = make_ledger_df(spark, ("a", 128))
    gaps = to_multiset(
        counters.find_id_gaps(feed_df, ledger_df),
        "gap_start",
        "gap_end",
        "delivered_ids",
    )
    assert gaps == Counter([(-1, -1, 0), (128, 191, 1), (320, 320, 0)])


def test_peak_backlog_includes_carryover_from_previous_hour(spark):
    feed_df = make_feed_df(spark, event(1, 1), event(2, 2))
    ledger_df = make_ledger_df(
        spark, ("a", 1, march_utc(1, hours=1.5)), ("a", 2, march_utc(1, hours=2))
    )
    hourly_rows = (
        latency.backlog_by_hour(feed_df, ledger_df).orderBy("hour_start").collect()
    )
    assert [(row.backlog, row.peak_backlog) for row in hourly_rows] == [
        (2, 2),
        (1, 2),
        (0, 0),
    ]


def test_retries_back_off_exponentially_and_dead_letter_on_fifth_failure(spark):
    rows = [
        (10 * count + n, "a", count, march_utc(1))
        for count in range(1, 6)
        for n in range(count)
    ]
    failures_df = make_df(spark, schemas.SEND_FAILURES, rows * 2)
    decisions_df = delivery.retry_decisions(failures_df, make_ledger_df(spark))
    expected_retries = [
        ("retry", march_utc(1, seconds=delay)) for delay in (30, 60, 120, 240)
    ]
    assert to_multiset(decisions_df, "decision", "next_try_at") == Counter(
        [*expected_retries, ("dead_letter", None)]
    )


def test_continuous_overlap_is_one_period_when_active_runs_change(spark):
    day_ranges = [(1, 3), (3, 9), (4, 6), (5, 7), (7, 8), (10, None)]
    run_rows = [
        {
            "run_id": n,
            "slot_id": 1,
            "started_at": march_utc(start),
            "ended_at": end and march_utc(end),
        }
        for n, (start, end) in enumerate(day_ranges)
    ]
    violations_df = runs.find_coverage_violations(
        make_df(spark, schemas.RELAY_RUNS, run_rows), now=march_utc(11)
    )
    expected = [
        (1, march_utc(4), march_utc(8), "overlap", 3),
        (1, march_utc(9), march_utc(10), "gap", 0),
    ]
    assert to_multiset(violations_df) == Counter(expected)
