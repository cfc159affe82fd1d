"""Tests comparing sketches with exact results and model predictions with held-out outcomes."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from postbag import schemas
from postbag.operators import causes, forecast, risk, sketches
from postbag.operators.events import get_first_arrivals
from postbag.plans import calendar, deliveries, feed
from postbag.sources.tables import load
from postbag.sources.versions import VersionedTable
from tests import odd_tables
from tests.support import to_multiset, connect_duckdb, make_df, march_utc, values

DEDUPED_EVENTS_SQL = """(
    FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)"""


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_duckdb(folder, sql, *parameters):
    return connect_duckdb(folder).execute(sql, parameters).fetchall()


def area_under_curve(scores_and_labels):
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def test_distinct_entity_estimates_are_within_five_percent(spark, folder):
    exact_counts = query_duckdb(
        folder,
        """
        WITH seen AS (SELECT producer, received_at::DATE AS seen_on, entity_id FROM event_feed)
        SELECT producer, d.seen_on, count(*) FILTER (s.seen_on = d.seen_on),
               count(DISTINCT entity_id) FILTER (s.seen_on = d.seen_on),
               count(DISTINCT entity_id) FILTER (s.seen_on > d.seen_on - 7),
               count(DISTINCT entity_id)
        FROM (SELECT DISTINCT producer, seen_on FROM seen) d JOIN seen s USING (producer)
        WHERE s.seen_on <= d.seen_on GROUP BY 1, 2
        """,
    )
    estimates = to_multiset(feed.approx_active_entities(spark, folder)).elements()
    for actual, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_stored_sketches_support_arbitrary_date_ranges(spark, tmp_path):
    events_df = spark.range(600_000).select(
        lit("a").alias("producer"),
        (col("id") % 250_000).alias("entity_id"),
        timestamp_seconds(floor(col("id") / 100_000) * 86_400).alias("received_at"),
    )
    sketches_df = VersionedTable(spark, str(tmp_path)).replace(
        sketches.build_daily_entity_sketches(events_df)
    )
    for last_day, expected in [(2, 100_000), (3, 200_000), (6, 250_000)]:
        estimates_df = sketches.estimate_distinct_entities(
            sketches_df, date(1970, 1, 2), date(1970, 1, last_day)
        )
        assert values(estimates_df, "entities") == pytest.approx([expected], rel=0.05)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_lags = query_duckdb(
        folder,
        f"""
        SELECT producer, event_type, list_sort(list(epoch_us(first_at) - epoch_us(occurred_at)))
        FROM {DEDUPED_EVENTS_SQL} JOIN (
            SELECT producer, event_id, min(delivered_at) AS first_at FROM delivery_ledger
            GROUP BY ALL
        ) USING (producer, event_id) GROUP BY 1, 2
        """,
    )
    estimates = to_multiset(deliveries.approx_lag_quantiles(spark, folder)).elements()
    for actual, (*group_key, lags) in zip(
        sorted(estimates), sorted(exact_lags), strict=True
    ):
        assert actual[:3] == (*group_key, len(lags))
        for estimate, quantile in zip(actual[3:], (0.5, 0.95, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)), len(lags))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_reports_all_hot_entities_and_excludes_infrequent_ones(spark, folder):
    exact_counts = dict(
        query_duckdb(
            folder, "SELECT (producer, entity_id), count(*) FROM event_feed GROUP BY 1"
        )
    )
    total_rows = sum(exact_counts.values())
    hot_entities = feed.hot_entities(spark, folder).collect()
    estimates = {
        (row.producer, row.entity_id): row.estimated_rows for row in hot_entities
    }
    assert {
        entity for entity, count in exact_counts.items() if count >= total_rows / 500
    } <= set(estimates)
    for entity, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[entity])
            <= total_rows / 1000
            <= exact_counts[entity]
        )


@pytest.mark.parametrize("partitions", [1, 40])
def test_finds_hot_entities_when_cardinality_exceeds_sketch_capacity(spark, partitions):
    total_rows, row_id = 300_000, col("id")
    entity_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id < 900, -2)
        .when(row_id >= total_rows - 445, -3)
        .otherwise(row_id)
    )
    events_df = spark.range(total_rows, numPartitions=partitions).select(
        lit("a:b"), entity_id
    )
    hot_entities_df = sketches.find_hot_entities(
        events_df.toDF("producer", "entity_id")
    )
    estimates = dict(
        to_multiset(hot_entities_df, "entity_id", "estimated_rows").elements()
    )
    assert estimates == pytest.approx(
        {-1: total_rows / 3, -2: total_rows / 500}, abs=total_rows / 1000
    )
    assert set(to_multiset(hot_entities_df, "producer", "total_rows")) == {
        ("a:b", total_rows)
    }


def test_delivered_prefilter_has_no_false_negatives(spark, folder):
    delivered_keys = set(
        query_duckdb(folder, "SELECT producer, event_id FROM delivery_ledger")
    )
    event_keys = query_duckdb(
        folder, "SELECT DISTINCT producer, event_id FROM event_feed"
    )
    result_df = deliveries.delivered_prefilter(spark, folder)
    assert to_multiset(result_df, "producer", "event_id") == Counter(event_keys)
    assert delivered_keys.isdisjoint(
        to_multiset(result_df.filter("NOT maybe_delivered"), "producer", "event_id")
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_keys_df(producer):
        return (
            spark.range(500_000).toDF("event_id").withColumn("producer", lit(producer))
        )

    bloom_filter_df = VersionedTable(spark, str(tmp_path)).replace(
        sketches.build_bloom_filter(make_keys_df("a"))
    )
    assert sum(file.stat().st_size for file in Path(tmp_path).rglob("*")) < 3 * 500_000
    assert (
        sketches.probe_bloom_filter(make_keys_df("b"), bloom_filter_df)
        .filter("maybe_delivered")
        .count()
        < 2_500
    )


def test_risk_model_holdout_auc_is_no_worse_than_event_type_baseline(
    spark, sample_folder, tmp_path
):
    baseline_scores = query_duckdb(
        sample_folder,
        f"""
        SELECT coalesce(avg(known) OVER (PARTITION BY event_type), avg(known) OVER ()), failed
        FROM (
            SELECT *, first_at IS NOT NULL AS failed,
                   CASE WHEN received_at < $1 THEN coalesce(first_at < $1, false)::INT END AS known
            FROM {DEDUPED_EVENTS_SQL} LEFT JOIN (
                SELECT producer, event_id, min(failed_at) AS first_at FROM send_failures
                GROUP BY ALL
            ) USING (producer, event_id)
        ) QUALIFY known IS NULL
        """,
        calendar.TRAINING_CUTOFF,
    )
    scored_df = deliveries.failure_risk(spark, sample_folder, store=str(tmp_path))
    model_scores = list(to_multiset(scored_df, "risk", "failed").elements())
    assert Counter(failed for _, failed in model_scores) == Counter(
        failed for _, failed in baseline_scores
    )
    assert area_under_curve(model_scores) >= area_under_curve(baseline_scores) - 0.02

    features_df = risk.with_features(
        get_first_arrivals(load(spark, sample_folder, "event_feed"))
    )
    rescored_df = risk.score(
        features_df, risk.load_latest_model(spark, f"{tmp_path}/models")
    )
    assert to_multiset(scored_df.drop("failed")) <= to_multiset(
        rescored_df, "producer", "event_id", "risk"
    )


def test_risk_model_ignores_failures_after_training_cutoff(spark, odd_folder, tmp_path):
    tables = odd_tables.generate_tables(seed=1)
    training_failures = [
        row
        for row in tables["send_failures"]
        if row["failed_at"] < calendar.TRAINING_CUTOFF
    ]
    truncated_folder = odd_tables.write(
        {**tables, "send_failures": training_failures}, tmp_path, files=3
    )
    full_df, truncated_df = (
        deliveries.failure_risk(spark, folder)
        for folder in (odd_folder, truncated_folder)
    )
    assert to_multiset(full_df.drop("failed")) == to_multiset(
        truncated_df.drop("failed")
    )
    assert all(0 <= score <= 1 for score in values(full_df, "risk"))


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_folder):
    shifted_volumes = query_duckdb(
        sample_folder,
        """
        SELECT (producer, date_trunc('hour', received_at) + INTERVAL 168 HOURS),
               count(DISTINCT feed_offset)
        FROM event_feed GROUP BY 1
        """,
    )
    baseline = Counter(dict(shifted_volumes))
    forecast_rows = list(
        to_multiset(feed.volume_forecast(spark, sample_folder)).elements()
    )
    assert set(Counter(producer for producer, *_ in forecast_rows).values()) == {168}
    total_abs_error = sum(
        abs(predicted - actual) for *_, predicted, actual in forecast_rows
    )
    assert total_abs_error < sum(
        abs(baseline[producer, hour] - actual)
        for producer, hour, _, actual in forecast_rows
    )


def test_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_volume(hour):
        return (
            10**6
            if hour >= 0
            else 100 if hour % 168 == 5 else 300 if hour == -200 else 10
        )

    rows = [
        ("a", march_utc(22, hours=hour), get_volume(hour)) for hour in range(-504, 24)
    ]
    volumes_df = make_df(
        spark, "producer string, hour_start timestamp, volume bigint", rows
    )
    forecast_rows = (
        forecast.forecast_week(volumes_df, march_utc(22))
        .orderBy("hour_start")
        .collect()
    )
    expected = [100 if hour == 5 else 10 for hour in range(168)]
    assert [row.forecast for row in forecast_rows] == pytest.approx(expected, rel=0.2)


def test_forecast_uses_older_weeks_and_is_robust_to_outlier_timestamp(spark):
    def predict(hours):
        rows = [
            ("a", march_utc(22, hours=hour), 50 + hour * hour % 37) for hour in hours
        ]
        volumes_df = make_df(
            spark, "producer string, hour_start timestamp, volume bigint", rows
        )
        forecast_rows = (
            forecast.forecast_week(volumes_df, march_utc(22))
            .orderBy("hour_start")
            .collect()
        )
        return [row.forecast for row in forecast_rows]

    five_week_baseline = predict(range(-5 * 168, 0))
    assert predict(range(-6 * 168, 0)) != five_week_baseline
    assert predict([-400_000, *range(-5 * 168, 0)]) == pytest.approx(
        five_week_baseline, rel=0.01
    )


def test_clusters_failures_by_cause_despite_varying_hosts_numbers_and_wording(spark):
    # The messages and hosts are synthetic test data.
    expected_clusters = [
        [
            (None, "Connection refused by broker-1.example.org:9092"),
            (None, "connection to 10.0.0.7:443 was refused"),
        ],
        [(None, "connection reset by peer 10.0.0.7")],
        [(429, "Too many requests, retry in 30 s"), (429, "quota 'gold' exhausted")],
        [
            (500, "java.io.IOException: disk full on /data/3\n\tat a.B.c(B.java:1)"),
            (500, "IOException: disk full again on /data/9\n\tat d.E.f(E.java:2)"),
        ],
        [(500, "schema 17 is unknown")],
        [(None, None), (None, "")],
    ]
    assert_grouped_as(spark, expected_clusters)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_can_span_status_codes_and_differ_by_one_word(spark):
    expected_clusters = [
        [(503, "TLS certificate expired")],
        [
            (503, "disk full"),
            (500, "disk full"),
            (None, "disk full"),
            (429, "disk full"),
        ],
        [(None, "connection reset by peer")],
        [(None, "connection refused by peer")],
        [(429, "throttled"), (429, None)],
        [(503, None)],
    ]
    assert_grouped_as(spark, expected_clusters)


def test_sample_failures_have_one_cause_per_failure_type(spark, sample_folder):
    labelled_df = deliveries.failure_causes(spark, sample_folder)
    assert len(to_multiset(labelled_df.filter("status_code = 429"), "cause")) == 1
    assert (
        len(to_multiset(labelled_df.filter("message ilike '%dropped%'"), "cause")) == 1
    )
    assert (
        len(to_multiset(labelled_df, "cause"))
        == len(to_multiset(labelled_df, "cause", "status_code"))
        >= 7
    )


def assert_grouped_as(spark, expected_clusters):
    rows = [
        {
            "failure_id": 10 * cluster_id + n,
            "event_id": cluster_id,
            "status_code": code,
            "message": message,
        }
        for cluster_id, failures in enumerate(expected_clusters)
        for n, (code, message) in enumerate(failures)
    ]
    labelled_df = causes.cluster_failures_by_cause(
        make_df(spark, schemas.SEND_FAILURES, rows * 2)
    )
    assignments = to_multiset(labelled_df, "event_id", "cause_id")
    assert assignments.total() == len(rows)
    assert (
        len(assignments)
        == len({cause_id for _, cause_id in assignments})
        == len(expected_clusters)
    )
