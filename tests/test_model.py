"""Tests for splitting, training, scoring and model selection. Ensembles are kept small for speed."""

from __future__ import annotations

import csv
import inspect
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from hoopline.jobs import scoring
from hoopline.model import linear, selection
from hoopline.operators import splits
from hoopline.operators.features import FEATURES, trainable_games, build_training_frame
from hoopline.operators.predictions import find_scoring_backlog
from hoopline.plans.catalog import discover_queries
from hoopline.plans.definitions import build_reference_sql
from hoopline.schemas import PLAYS
from hoopline.sources.ledger import utc_now
from hoopline.sources.tables import read_table
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming.serving import ModelRetrainer
from tests.support import (
    june_timestamp,
    collect_by_key,
    connect_duckdb,
    make_play,
    collect_dicts,
    stop,
    table,
)


def make_labelled_games(spark, wins, losses):
    select_exprs = [
        "CAST(id AS STRING) AS game_id",
        f"IF(id < {wins}, 1, 0) AS home_win",
        "2L AS frame_rows",
    ]
    return spark.range(wins + losses).selectExpr(*select_exprs)


def held_out(split):
    return {row.game_id: row.home_win for row in split.side("test").collect()}


def test_stratified_split_rounds_half_to_even_per_label(spark, either_slicing):
    split = splits.split_games(make_labelled_games(spark, 10, 14), test_size=0.25)
    assert Counter(held_out(split).values()) == {1: 2, 0: 4}
    assert (split.train_games, split.test_games) == (18, 6)
    assert (split.train_rows, split.test_rows) == (36, 12)


def test_split_depends_on_seed_not_partitioning(spark):
    games_df = make_labelled_games(spark, 2, 60)
    holdout_games = held_out(splits.split_games(games_df))
    assert Counter(holdout_games.values()) == {1: 1, 0: 12}
    assert held_out(splits.split_games(games_df.repartition(5))) == holdout_games
    assert held_out(splits.split_games(games_df, seed=7)) != holdout_games


@pytest.mark.parametrize(
    ("wins", "losses", "min_games"), [(0, 30, 0), (1, 30, 0), (9, 10, 20)]
)
def test_split_rejects_too_few_games_overall_or_per_label(
    spark, wins, losses, min_games
):
    with pytest.raises(splits.NotEnoughGamesError):
        splits.split_games(
            make_labelled_games(spark, wins, losses), min_games=min_games
        )


def make_repeated_states(spark, num_rows, num_partitions=3, clock_expr="id % 7 * 60"):
    """Build a training DataFrame with few distinct game states, where the leader usually wins."""
    feature_exprs = {"score_margin": "id % 11 - 5", "seconds_remaining": clock_expr}
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "CAST(id DIV 60 AS STRING) AS game_id",
        "CAST(id AS STRING) AS play_id",
        "IF(pmod(hash(id), 20) < id % 11 + id % 7, 1, 0) AS home_win",
        *(f"{feature_exprs.get(name, 1)} AS {name}" for name in FEATURES),
    )


def test_scoring_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scoring.score_warehouse(
            Warehouse(spark, str(tmp_path)), str(tmp_path / "no model")
        )


def test_tuning_trials_reuse_the_same_training_df(spark, tmp_path, monkeypatch):
    original_fit, fit_inputs = GBTClassifier.fit, []

    def spy_fit(classifier, train_df):
        fit_inputs.append(train_df)
        return original_fit(classifier, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    plays_df = table(
        spark, PLAYS, [make_play(f"g{n}", 1, n % 2 * 2, 1) for n in range(20)]
    )
    selection.tune_hyperparameters(plays_df, str(tmp_path / "best"), (1, 2), (1,))
    first_df, second_df = fit_inputs
    assert first_df is second_df and first_df.count() == 12


def test_logistic_weights_minimise_the_objective(spark, small_data_dir):
    plays_df = read_table(spark, small_data_dir, PLAYS)
    train_df = build_training_frame(
        plays_df.selectExpr("* EXCEPT (scoring_play)", "true AS scoring_play")
    )
    terms = collect_by_key(linear.fit_logistic_terms(train_df), "term")
    rows = collect_dicts(train_df)

    feature_matrix = np.array(
        [[row[name] for name in FEATURES] for row in rows], dtype=float
    )
    labels = np.array([row["home_win"] for row in rows])
    means = feature_matrix.mean(axis=0)
    stddevs = feature_matrix.std(axis=0)
    assert [terms[name]["feature_mean"] for name in FEATURES] == pytest.approx(means)
    assert [terms[name]["feature_stddev"] for name in FEATURES] == pytest.approx(
        stddevs
    )

    design_matrix = np.c_[
        (feature_matrix - means) / np.where(stddevs > 0, stddevs, 1), np.ones(len(rows))
    ]
    l2_penalties = np.r_[np.full(len(FEATURES), 0.005), 0]

    def objective(weights):
        logits = design_matrix @ weights
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + l2_penalties @ weights**2
        )

    optimal_weights = np.zeros(len(l2_penalties))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design_matrix @ optimal_weights))
        gradient = (
            design_matrix.T @ (probs - labels) / len(rows)
            + 2 * l2_penalties * optimal_weights
        )
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            rows
        ) + np.diag(2 * l2_penalties)
        optimal_weights -= np.linalg.solve(hessian, gradient)
    fitted_weights = np.array(
        [terms[name]["weight"] for name in (*FEATURES, "intercept")]
    )
    assert objective(fitted_weights) - objective(optimal_weights) < 1e-5


def test_logistic_regression_requires_both_labels(spark):
    plays_df = table(spark, PLAYS, [make_play("g", 1, 2, 0)])
    assert trainable_games(plays_df).count() == 1
    with pytest.raises(splits.NotEnoughGamesError):
        linear.fit_logistic_terms(build_training_frame(plays_df))
