"""Queries that evaluate the stored models' predictions against actual game outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.jobs.training import report_stored_models
from hoopline.operators import isotonic, metrics
from hoopline.operators.features import labelled_predictions
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS
from hoopline.sources.tables import read_tables
from hoopline.storage import new_work_folder

_MODEL_KEY = ["model_path"]


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_predictions(*read_tables(spark, data_dir, PLAYS, PREDICTIONS))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed home win rates, in ten bins per model."""
    return metrics.compute_calibration_bins(
        metrics.aggregate_bin_totals(
            _load_labelled_predictions(spark, data_dir), _MODEL_KEY
        ),
        _MODEL_KEY,
    )


def model_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's Brier score, log loss and calibration, and read them back."""
    plays, predictions = read_tables(spark, data_dir, PLAYS, PREDICTIONS)
    return report_stored_models(plays, predictions, new_work_folder(spark, "reports"))


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_auc(_load_labelled_predictions(spark, data_dir), _MODEL_KEY)


def approx_running_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate cumulative ROC AUC by day."""
    return metrics.compute_running_roc_auc(_load_labelled_predictions(spark, data_dir))


def model_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's prediction error by period, game phase and month."""
    return metrics.compute_error_slices(
        *read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the plays that both scored."""
    return metrics.compare_models(*read_tables(spark, data_dir, PLAYS, PREDICTIONS))


def recalibrate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration of each model's predicted probabilities."""
    return isotonic.fit_isotonic_calibration(
        _load_labelled_predictions(spark, data_dir)
    )
