"""The model's twelve features and its training labels.

Stored plays and raw game states use the same feature expressions, which prevents
training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import basketball, named_columns
from hoopline.functions.basketball import HAS_SCORE, IS_ELIGIBLE, IS_LATE, PLAY_ORDER
from hoopline.functions.numbers import safe_abs
from hoopline.functions.ordered import last_by
from hoopline.operators.games import final_score_aggregates
from hoopline.operators.plays import build_game_slices, join_games
from hoopline.schemas import PLAY_KEY

# The features in model order: five taken from the game state, then seven derived from it.
STATE_FEATURES = (
    "period",
    "seconds_remaining",
    "home_score",
    "away_score",
    "score_margin",
)
DERIVED_FEATURES = {
    "abs_score_margin": safe_abs("score_margin"),
    "total_score": "CAST(home_score AS BIGINT) + away_score",
    "score_margin_per_minute": "score_margin / (greatest(seconds_remaining, 1) / 60)",
    "is_home_leading": "IF(score_margin > 0, 1, 0)",
    "is_tied": "IF(score_margin = 0, 1, 0)",
    "is_late_game": f"IF({IS_LATE}, 1, 0)",
    "is_scoring_play": "IF(scoring_play, 1, 0)",
}
FEATURES = (*STATE_FEATURES, *DERIVED_FEATURES)

# A game's label, as an aggregate over its eligible plays. A tied game is labelled 0.
_HOME_WIN = last_by("IF(home_score > away_score, 1, 0)", PLAY_ORDER)


def with_features(states: DataFrame) -> DataFrame:
    """Add the derived features to rows that have the state features and ``scoring_play``."""
    return states.select("*", *named_columns(**DERIVED_FEATURES))


def with_state_features(states: DataFrame) -> DataFrame:
    """Compute ``score_margin`` from the scores of raw game states, then apply ``with_features``."""
    margin = basketball.margin("home_score", "away_score")
    return with_features(states.selectExpr("*", f"{margin} AS score_margin"))


def play_features(plays: DataFrame) -> DataFrame:
    """Return the features of every eligible play. The stored margin is not recomputed."""
    return with_features(plays.filter(IS_ELIGIBLE)).selectExpr(*PLAY_KEY, *FEATURES)


def home_wins(plays: DataFrame) -> DataFrame:
    """Return the ``home_win`` label and training ``frame_rows`` per game with an eligible play."""
    return (
        plays.filter(IS_ELIGIBLE)
        .groupBy("game_id")
        .agg(*named_columns(home_win=_HOME_WIN, frame_rows="count(period)"))
    )


def trainable_games(plays: DataFrame) -> DataFrame:
    """Return ``home_wins`` for games that contribute at least one training row."""
    return home_wins(plays).filter("frame_rows > 0")


def build_training_frame(
    plays: DataFrame, games: DataFrame | None = None, game_count: int | None = None
) -> DataFrame:
    """Return the features and game label of every eligible play that has a period.

    Pass labelled ``games``, such as a split, to use their label and include their other columns.
    If ``game_count`` is given and small, the join avoids shuffling the plays.
    """
    games = (home_wins(plays) if games is None else games).drop("frame_rows")
    label_columns = [name for name in games.columns if name != "game_id"]
    labelled = join_games(plays, games, game_count).filter(
        f"{IS_ELIGIBLE} AND period IS NOT NULL"
    )
    return with_features(labelled).selectExpr(
        *PLAY_KEY, "sequence_number", *FEATURES, *label_columns
    )


def labelled_plays(plays: DataFrame) -> DataFrame:
    """Return the key of every eligible play with its game's ``home_win`` label."""
    labelled = build_game_slices(plays).join(
        plays.filter(IS_ELIGIBLE), home_wins(plays)
    )
    return labelled.selectExpr(*PLAY_KEY, "home_win")


def labelled_predictions(
    plays: DataFrame, predictions: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Join predictions to eligible plays and their labels, for evaluating stored models.

    Each row includes its play's columns, plus the columns of ``games`` if provided.
    """
    labels = home_wins(plays).drop("frame_rows")
    if games is not None:
        labels = labels.join(games, "game_id", "left")
    return build_game_slices(plays).join(
        predictions.join(plays.filter(IS_ELIGIBLE), PLAY_KEY), labels
    )


def game_labels(plays: DataFrame) -> DataFrame:
    """Compare each game's label with its reported winner.

    The label comes from the last eligible play and the winner from the last play with a score, so
    they disagree when the deciding basket has an unparseable clock.
    """
    label_play = last_by(
        "struct(play_id, home_score, away_score)", PLAY_ORDER, IS_ELIGIBLE
    )
    label_is_home_win = "label.home_score > label.away_score"
    return (
        plays.filter(HAS_SCORE)
        .groupBy("game_id")
        .agg(*named_columns(label=label_play, **final_score_aggregates()))
        .filter("label IS NOT NULL")
        .selectExpr(
            "game_id",
            "label.play_id AS label_play_id",
            "label.home_score AS label_home_score",
            "label.away_score AS label_away_score",
            f"IF({label_is_home_win}, 1, 0) AS home_win",
            "home_score_final",
            "away_score_final",
            f"{basketball.winner('home_score_final', 'away_score_final')} AS winner",
            f"({label_is_home_win}) != (home_score_final > away_score_final) AS disagrees",
        )
    )
