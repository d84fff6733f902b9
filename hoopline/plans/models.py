"""Training, evaluation and inference for the win probability model.

Queries that only need a saved model reuse the one this application trained on the same plays
with the same settings. If no such model exists, it is trained first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.jobs import scoring, training
from hoopline.model import linear, selection
from hoopline.model.boosted import Boosting, WinModel
from hoopline.operators.features import trainable_games, build_training_frame
from hoopline.operators.requests import generate_what_if_states
from hoopline.operators.splits import split_games
from hoopline.plans.workspace import Workspace, get_model_registry
from hoopline.schemas import (
    PLAY_KEY,
    PLAYS,
    PREDICTION_REQUESTS,
    PREDICTIONS,
    TRAINING_RUNS,
)
from hoopline.session import run_concurrently
from hoopline.sources.tables import read_table
from hoopline.storage import new_work_folder


def _load_saved_model(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> WinModel:
    return WinModel.load(
        spark, get_model_registry(spark, data_dir, settings).model_path()
    )


def _run_scoring_job(
    job: Callable[..., scoring.ScoringRun],
    spark: SparkSession,
    data_dir: str,
    settings: Boosting,
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    model_path, predictions = run_concurrently(
        spark,
        lambda: get_model_registry(spark, data_dir, settings).model_path(),
        lambda: workspace.warehouse(PREDICTIONS).predictions,
    )
    job(read_table(spark, data_dir, PLAYS), predictions, model_path)
    return (
        predictions.read().filter(F.col("model_path") == model_path).drop("scored_at")
    )


def train_win_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Train and save a new model, write its reports, log the run and return holdout metrics."""
    runs = Workspace(spark, data_dir).warehouse(TRAINING_RUNS).training_runs
    return get_model_registry(spark, data_dir, settings).train(runs)


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Fit the model on the training games and score each play in the holdout games."""
    plays = read_table(spark, data_dir, PLAYS)
    split = split_games(trainable_games(plays), seed=settings.seed)
    model = WinModel.fit(split.frame(plays, "train"), settings)
    return training.score_held_out(model, plays, split).select(
        *PLAY_KEY,
        "home_win",
        "score_margin",
        "seconds_remaining",
        "home_win_probability",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Rank the model's features by importance."""
    model = _load_saved_model(spark, data_dir, settings)
    return training.report_importances(spark, model, new_work_folder(spark, "reports"))


def score_warehouse(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score all eligible plays into the predictions table and return this model's rows."""
    return _run_scoring_job(scoring.score_plays, spark, data_dir, settings)


def rescore_stale_games(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score only the games in the backlog and return this model's stored predictions."""
    return _run_scoring_job(scoring.rescore_stale_games, spark, data_dir, settings)


def score_requests(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score valid prediction requests and reject invalid ones."""
    model_path = get_model_registry(spark, data_dir, settings).model_path()
    requests = read_table(spark, data_dir, PREDICTION_REQUESTS)
    return scoring.answer_requests(
        requests, model_path, new_work_folder(spark, "answers")
    )


def score_what_if_states(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Predict win probability for late-game plays with up to three extra points for either team."""
    states = generate_what_if_states(read_table(spark, data_dir, PLAYS))
    scored = _load_saved_model(spark, data_dir, settings).score_states(states)
    return scored.select(
        *PLAY_KEY, "extra_points", "home_score", "away_score", "home_win_probability"
    )


def cross_validate_win_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return each game's out-of-fold error from five-fold cross-validation."""
    return selection.cross_validate(
        read_table(spark, data_dir, PLAYS), settings=settings
    )


def tune_win_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return validation errors for six tree depth/count combinations and save the best model."""
    plays = read_table(spark, data_dir, PLAYS)
    return selection.tune_hyperparameters(
        plays, new_work_folder(spark, "best-model"), settings=settings
    )


def logistic_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression baseline on standardized features."""
    return linear.fit_logistic_terms(
        build_training_frame(read_table(spark, data_dir, PLAYS))
    )
