"""Training data queries: features, labels, train/test splits and empirical baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import distributions, features, splits, win_rates
from hoopline.schemas import PLAYS
from hoopline.sources.tables import read_table


def play_features(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Compute the twelve features for each eligible play, optionally filtered to one game."""
    return features.play_features(read_table(spark, data_dir, PLAYS, game_id))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and home-win label for each trainable play."""
    return features.build_training_frame(read_table(spark, data_dir, PLAYS))


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's training label, flagging mismatches with the reported winner."""
    return features.game_labels(read_table(spark, data_dir, PLAYS))


def stratified_game_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = splits.TEST_SIZE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign each trainable game to the training or test set."""
    games = features.trainable_games(read_table(spark, data_dir, PLAYS))
    return splits.split_games(games, test_size, seed).games


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize games, rows and home wins for the training and test sets."""
    return splits.compute_split_sizes(stratified_game_split(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles separately for home wins and home losses."""
    return distributions.feature_quantiles(training_frame(spark, data_dir))


def empirical_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed home win rate by score margin and minute."""
    return win_rates.compute_empirical_win_rates(read_table(spark, data_dir, PLAYS))


def state_win_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win probabilities by backward induction over observed margin transitions."""
    return win_rates.build_state_win_table(read_table(spark, data_dir, PLAYS))
