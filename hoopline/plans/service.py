"""Prediction service reports: request validation, feature drift, traffic and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import distributions, latency, requests
from hoopline.operators.features import build_training_frame
from hoopline.schemas import PLAYS, PREDICTION_REQUESTS, REQUEST_LOG
from hoopline.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request along with any fields that are outside the allowed ranges."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, PREDICTION_REQUESTS)
    )
    return validated.drop("received_at")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve features for each valid request."""
    return requests.build_request_features(
        read_table(spark, data_dir, PREDICTION_REQUESTS)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and prediction requests."""
    training_df = build_training_frame(read_table(spark, data_dir, PLAYS))
    return distributions.feature_drift(training_df, request_features(spark, data_dir))


def approx_distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of requested game states."""
    return requests.estimate_distinct_states_by_day(
        read_table(spark, data_dir, PREDICTION_REQUESTS)
    )


def frequent_request_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game states requested often enough to justify precomputing their predictions."""
    return requests.find_frequent_states(
        read_table(spark, data_dir, PREDICTION_REQUESTS)
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput and latency for each load test."""
    return latency.summarize_load_tests(read_table(spark, data_dir, REQUEST_LOG))


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per endpoint over the full request log."""
    return latency.compute_endpoint_percentiles(
        read_table(spark, data_dir, REQUEST_LOG)
    )


def approx_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per endpoint."""
    return latency.estimate_daily_latency(read_table(spark, data_dir, REQUEST_LOG))
