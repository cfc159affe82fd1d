"""Tests for sizing recommendations, using inputs small enough to verify by hand."""

from collections import Counter

from postbag import schemas
from postbag.operators import sizing
from tests.support import to_multiset, event, make_df, march_utc


def test_dedupe_window_is_measured_from_first_arrival(spark):
    arrivals = [(1, 61), (2, 121), (3, 122), (3, 122)]
    rows = [
        event(offset, 1, received_at=march_utc(1, seconds=second))
        for offset, second in arrivals
    ]
    result = sizing.evaluate_dedupe_windows(
        make_df(spark, schemas.EVENT_FEED, rows), [60, 61]
    )
    assert to_multiset(result) == Counter(
        [("a", 60, 1, 1, 2, 1), ("a", 61, 1, 0, 2, 0)]
    )


def test_grace_period_estimate_censors_killed_runs_at_kill_time(spark):
    shutdowns = [(1, 0), (1.5, 137), (3, 0), (7200, 0)]
    rows = [
        {
            "signalled_at": march_utc(1),
            "ended_at": march_utc(1, seconds=drain_seconds),
            "exit_code": exit_code,
        }
        for drain_seconds, exit_code in shutdowns
    ]
    never_signalled = {"ended_at": march_utc(1), "exit_code": 1}
    runs = make_df(spark, schemas.RELAY_RUNS, [*rows, never_signalled])
    result = to_multiset(
        sizing.evaluate_grace_periods(runs, march_utc(2)),
        "grace_s",
        "draining",
        "clean_share",
    )
    assert result == Counter(
        [(1, 4, 0.25), (2, 3, 0.25), (3, 2, 0.625), (7200, 1, 1.0)]
    )


def test_hot_entity_gets_dedicated_slot(spark):
    entity_ids = [*range(50), *[50] * 100, *range(51, 101)]
    events = make_df(
        spark,
        schemas.EVENT_FEED,
        [event(0, 0, entity_id=entity_id) for entity_id in entity_ids],
    )
    slots = sizing.compute_balanced_slots(events, 8).orderBy("slot_no").collect()
    assert [slot.event_count for slot in slots] == [25, 25, 100, 25, 25]
    assert [slot.first_entity_id for slot in slots] == [0, 25, 50, 51, 76]
