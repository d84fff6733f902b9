"""Check model metrics and distributions against hand-computed and brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from hoopline.operators import distributions, isotonic, latency, metrics
from hoopline.operators.features import FEATURES
from hoopline.operators.requests import (
    STATE_COLUMNS,
    build_request_features,
    filter_valid_requests,
)
from hoopline.plans import learning, service
from hoopline.schemas import PREDICTION_REQUESTS, REQUEST_LOG
from hoopline.session import create_local_df
from hoopline.sources.tables import read_table
from tests.support import june_timestamp, collect_by_key, collect_dicts, table

SAMPLE_COLUMNS = {
    "model_path": "string",
    "home_win_probability": "double",
    "home_win": "int",
    "scored_at": "timestamp",
}
MODEL_KEY = ["model_path"]


@pytest.fixture(scope="module")
def samples():
    """Return predictions for four models: continuous, rounded (many ties), inverted, single-class."""
    rng, rows = random.Random(2), []
    for _ in range(150):
        probability = rng.random()
        scored_at = june_timestamp(rng.choice([1, 2, 9]))
        label = int(rng.random() < probability)
        rows += [
            ("fine", probability, label, scored_at),
            ("coarse", round(probability, 1), label, scored_at),
        ]
        rows.append(("inverted", 1 - round(probability, 1), label, scored_at))
    return rows + [
        ("one label", 0.0, 1, june_timestamp(1)),
        ("one label", 0.6, 1, june_timestamp(1)),
    ]


def brute_force_roc_auc(samples):
    pairs = [(a[1], b[1]) for a in samples if a[2] == 1 for b in samples if b[2] == 0]
    return (
        fmean((pos > neg) + (pos == neg) / 2 for pos, neg in pairs) if pairs else None
    )


def test_error_metrics_match_hand_computed_values(spark):
    rows = zip(
        "mmmmmm", [0.1, 0.25, 0.5, 0.5, 0.75, 0.9], [0, 0, 1, 0, 1, 1], [None] * 6
    )
    df = create_local_df(
        spark, [*rows, ("sure and wrong", 0.0, 1, None)], SAMPLE_COLUMNS
    )
    actual = collect_by_key(
        metrics.compute_error_metrics(
            metrics.aggregate_bin_totals(df, MODEL_KEY), MODEL_KEY
        ),
        "model_path",
    )
    assert list(actual["m"].values())[1:] == pytest.approx(
        [6, 0.1075, 0.362063, 0.883333], abs=1e-6
    )
    assert actual["sure and wrong"]["log_loss"] == pytest.approx(34.538776)


def test_roc_auc_matches_brute_force(spark, samples, either_slicing):
    actual = collect_by_key(
        metrics.roc_auc(create_local_df(spark, samples, SAMPLE_COLUMNS), MODEL_KEY),
        "model_path",
    )
    assert len(actual) == 4
    for model, row in actual.items():
        assert row["roc_auc"] == pytest.approx(
            brute_force_roc_auc([s for s in samples if s[0] == model])
        )


def test_running_roc_auc_includes_all_earlier_days(spark, samples):
    df = create_local_df(spark, samples, SAMPLE_COLUMNS)
    actual = collect_by_key(
        metrics.compute_running_roc_auc(df), "model_path", "scored_day"
    )
    assert set(actual) == {(sample[0], sample[3].date()) for sample in samples}
    for (model, day), row in actual.items():
        samples_to_date = [
            sample
            for sample in samples
            if sample[0] == model and sample[3].date() <= day
        ]
        positives = sum(sample[2] for sample in samples_to_date)
        assert (row["positives"], row["negatives"]) == (
            positives,
            len(samples_to_date) - positives,
        )
        assert row["roc_auc"] == pytest.approx(
            brute_force_roc_auc(samples_to_date), abs=0.002
        )


def test_isotonic_calibration_matches_max_min_formula(spark, samples, either_slicing):
    points_by_model = defaultdict(list)
    df = create_local_df(spark, samples, SAMPLE_COLUMNS)
    for row in sorted(isotonic.fit_isotonic_calibration(df).collect()):
        points_by_model[row.model_path].append(row)
    assert sum(
        row.samples for points in points_by_model.values() for row in points
    ) == len(samples)
    for points in points_by_model.values():
        cum_wins = [
            sum(row.home_wins for row in points[:end]) for end in range(len(points) + 1)
        ]
        cum_samples = [
            sum(row.samples for row in points[:end]) for end in range(len(points) + 1)
        ]
        for index, row in enumerate(points):
            ends = range(index + 1, len(points) + 1)
            expected = max(
                min(
                    (cum_wins[end] - cum_wins[start])
                    / (cum_samples[end] - cum_samples[start])
                    for end in ends
                )
                for start in range(index + 1)
            )
            assert row.calibrated_probability == pytest.approx(expected)


def test_percentiles_select_observed_value_rounding_half_to_even(spark, either_slicing):
    def make_calls(endpoint, latencies, ok=True):
        common_fields = {
            "bench_id": 1,
            "endpoint": endpoint,
            "started_at": june_timestamp(1),
            "ok": ok,
        }
        return [{**common_fields, "latency_ms": value} for value in latencies]

    rows = make_calls("four", [1, 2, 3, 4, None]) + make_calls("four", [500], ok=False)
    rows += make_calls("six", range(1, 7)) + make_calls("hundred", range(1, 101))
    rows += make_calls("down", [None, None], ok=False)
    summary_df = latency.summarize_load_tests(table(spark, REQUEST_LOG, rows))
    assert {row.endpoint: row[2:] for row in summary_df.collect()} == {
        "four": (6, 5, 1, 10.0, 2.5, 3, 4, 4, 4),
        "six": (6, 6, 0, 1000.0, 3.5, 3, 6, 6, 6),
        "hundred": (100, 100, 0, 1000.0, 50.5, 51, 95, 99, 100),
        "down": (2, 0, 2, 0, 0, 0, 0, 0, 0),
    }


def assert_near_rank(value, sorted_values, quantile, relative_error):
    """Assert that ``value`` occurs in ``sorted_values`` within the rank error of ``quantile``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_daily_latency_is_within_rank_error(spark, data_dir):
    latencies = defaultdict(list)
    for call in collect_dicts(read_table(spark, data_dir, REQUEST_LOG)):
        if call["ok"] and call["latency_ms"] is not None:
            latencies[call["endpoint"], call["started_at"].date()].append(
                call["latency_ms"]
            )
    actual = collect_by_key(
        service.approx_daily_latency(spark, data_dir), "endpoint", "call_day"
    )
    assert {key: row["samples"] for key, row in actual.items()} == {
        key: len(values) for key, values in latencies.items()
    }
    for key, row in actual.items():
        for percentile in latency.PERCENTILES:
            assert_near_rank(
                row[f"p{percentile}_ms"],
                sorted(latencies[key]),
                percentile / 100,
                0.001,
            )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    training_rows = collect_dicts(learning.training_frame(spark, data_dir))
    actual = collect_by_key(
        learning.approx_feature_quantiles(spark, data_dir), "feature", "home_win"
    )
    assert len(actual) == 2 * len(FEATURES)
    for (feature, label), row in actual.items():
        values = sorted(
            play[feature] for play in training_rows if play["home_win"] == label
        )
        exact_stats = [
            row[name] for name in ("samples", "min_value", "max_value", "mean_value")
        ]
        assert exact_stats == pytest.approx(
            [len(values), values[0], values[-1], fmean(values)]
        )
        for percentile in (5, 25, 50, 75, 95):
            assert_near_rank(row[f"p{percentile:02}"], values, percentile / 100, 0.005)


def test_approx_distinct_states_are_within_five_percent(spark, data_dir):
    states_by_day = defaultdict(list)
    for request in collect_dicts(
        filter_valid_requests(read_table(spark, data_dir, PREDICTION_REQUESTS))
    ):
        states_by_day[request["received_at"].date()].append(
            tuple(request[field] for field in STATE_COLUMNS)
        )
    actual = collect_by_key(
        service.approx_distinct_states(spark, data_dir), "request_day"
    )
    seen_states = set()
    assert set(actual) == set(states_by_day)
    for day, row in sorted(actual.items()):
        seen_states.update(states_by_day[day])
        assert row["requests"] == len(states_by_day[day])
        assert row["distinct_states"] == pytest.approx(
            len(set(states_by_day[day])), rel=0.05
        )
        assert row["distinct_states_so_far"] == pytest.approx(
            len(seen_states), rel=0.05
        )


def test_feature_drift_is_null_for_empty_baseline(spark):
    request = {
        "request_id": 1,
        "period": 4,
        "seconds_remaining": 0,
        "home_score": 1,
        "away_score": 3,
    }
    features_df = build_request_features(table(spark, PREDICTION_REQUESTS, [request]))
    drift = collect_by_key(
        distributions.feature_drift(features_df.filter("false"), features_df), "feature"
    )
    assert set(drift) == set(FEATURES)
    assert list(drift["score_margin_per_minute"].values())[1:] == [
        0,
        1,
        None,
        -120.0,
        None,
        None,
    ]
