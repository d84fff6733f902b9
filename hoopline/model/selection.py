"""Cross-validation and hyperparameter tuning for the win probability model.

Independent fits run concurrently, because a single fit is a long sequence of small jobs that
leaves most of the cluster idle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hoopline.functions import named_columns, probability
from hoopline.model.boosted import Boosting, WinModel, training_examples
from hoopline.operators import metrics
from hoopline.operators.features import FEATURES, trainable_games, build_training_frame
from hoopline.operators.splits import TEST_SIZE, assign_stratified_folds, split_games
from hoopline.session import create_local_df, map_concurrently
from hoopline.storage import checkpoint, scratch_tables

_TRIAL_COLUMNS = {
    "max_depth": "int",
    "trees": "int",
    "fit_games": "bigint",
    "validation_games": "bigint",
    "log_loss": "double",
    "brier_score": "double",
    "is_best": "boolean",
}


def cross_validate(
    plays: DataFrame, num_folds: int = 5, settings: Boosting = Boosting()
) -> DataFrame:
    """Return each game's out-of-fold mean probability and Brier score."""
    spark = plays.sparkSession
    games = assign_stratified_folds(trainable_games(plays), num_folds, settings.seed)
    metric_columns = named_columns(
        frame_rows="count(*)",
        mean_probability="avg(home_win_probability)",
        brier_score=f"avg({probability.squared_error('home_win_probability', 'home_win')})",
    )
    with scratch_tables(spark) as materialize:
        # Each fold scans this data several times, which is much cheaper in a columnar format.
        training_df = materialize(
            build_training_frame(plays, games).drop("sequence_number")
        )

        def score_fold(fold: int) -> DataFrame:
            model = WinModel.fit(training_df.filter(F.col("fold") != fold), settings)
            scored = model.score(training_df.filter(F.col("fold") == fold))
            return checkpoint(
                scored.groupBy("game_id", "fold", "home_win").agg(*metric_columns)
            )

        return reduce(
            DataFrame.union, map_concurrently(spark, score_fold, range(num_folds))
        )


def tune_hyperparameters(
    plays: DataFrame,
    model_path: str,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (50, 250),
    settings: Boosting = Boosting(),
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Grid search over depth and tree count, save the best model, and return one row per trial.

    The test games of a training run are held out, and its training games are split again into
    training and validation sets. The lowest log loss is selected; ties go to the smaller model.
    """
    spark = plays.sparkSession
    train_games = split_games(trainable_games(plays), test_size, settings.seed).side(
        "train"
    )
    split = split_games(train_games, test_size, settings.seed)
    train_df = training_examples(split.frame(plays, "train"), settings)
    validation_df = checkpoint(split.frame(plays, "test").select(*FEATURES, "home_win"))

    def run_trial(trial: Boosting) -> tuple[WinModel, Row]:
        model = WinModel.fit(train_df, trial)
        bin_totals = metrics.aggregate_bin_totals(model.score(validation_df), [])
        return model, metrics.compute_error_metrics(bin_totals, []).first()

    trials = [
        replace(settings, max_depth=depth, trees=trees)
        for depth in sorted(depths)
        for trees in sorted(tree_counts)
    ]
    models, results = zip(*map_concurrently(spark, run_trial, trials))
    best_index = min(range(len(trials)), key=lambda index: results[index].log_loss)
    models[best_index].save(spark, model_path)
    split_sizes = (split.train_games, split.test_games)
    rows = [
        (
            trial.max_depth,
            trial.trees,
            *split_sizes,
            result.log_loss,
            result.brier_score,
            index == best_index,
        )
        for index, (trial, result) in enumerate(zip(trials, results))
    ]
    return create_local_df(spark, rows, _TRIAL_COLUMNS)
