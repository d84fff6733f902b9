"""Play-by-play views of a game: play log, timelines, lead changes and turning points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions import basketball, named_columns
from hoopline.functions.basketball import HAS_SCORE, PHASE, PLAY_ORDER
from hoopline.operators.picking import get_top_n_per_key
from hoopline.operators.predictions import get_latest_models, add_latest_probability
from hoopline.operators.skew import Slices, join_groups
from hoopline.schemas import PREDICTIONS


def build_game_slices(plays: DataFrame) -> Slices:
    """Build the slices that range-partition each game's plays by play order."""
    return Slices.of(plays, ["game_id"], PLAY_ORDER)


def join_games(
    plays: DataFrame,
    games: DataFrame,
    game_count: int | None,
    how: str = "inner",
    order: Sequence[str] = PLAY_ORDER,
) -> DataFrame:
    """Join play-level rows to a table with one row for each of ``game_count`` games.

    Unless that count is known to be small, long games are sliced by ``order`` to avoid shuffle skew.
    """
    return join_groups(plays, games, ["game_id"], order, game_count, how)


def play_log(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Number the plays within each game and add the game's latest model and its probability."""
    slices = build_game_slices(plays)
    numbered = slices.scan(slices.tag(plays), position="position")
    latest_models = get_latest_models(predictions).select("game_id", "model_path")
    with_model = slices.join(numbered, latest_models, "left")
    return with_model.join(predictions, list(PREDICTIONS.key), "left").selectExpr(
        "game_id",
        "play_id",
        "position",
        "sequence_number",
        "period",
        "clock_display",
        "home_score",
        "away_score",
        "score_margin",
        "model_path",
        "home_win_probability",
        "play_type_text",
        "text",
    )


def scored_plays(
    plays: DataFrame, predictions: DataFrame, slices: Slices, *extra_columns: str
) -> DataFrame:
    """Select each play's ordering columns, ``extra_columns`` and latest probability for a scan."""
    projected = plays.select("game_id", *PLAY_ORDER, *extra_columns)
    return slices.computed_once(add_latest_probability(projected, predictions))


def build_timelines(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build each game's ``probability`` and ``margin`` series in long format, with no gaps or nulls."""
    slices = build_game_slices(plays)
    with_running_counts = slices.scan(
        scored_plays(plays, predictions, slices, "score_margin"),
        running={
            "probabilities": "IF(home_win_probability IS NULL, 0, 1)",
            "margins": "IF(score_margin IS NULL, 0, 1)",
        },
    )
    unpivot_expr = """stack(2,
        'probability', probabilities, home_win_probability,
        'margin', margins, CAST(score_margin AS DOUBLE)) AS (series, point, value)"""
    return (
        with_running_counts.selectExpr(
            "game_id", "play_id", "sequence_number", unpivot_expr
        )
        .filter("value IS NOT NULL")
        .selectExpr("game_id", "series", "play_id", "sequence_number", "point", "value")
    )


def lead_change_plays(plays: DataFrame) -> DataFrame:
    """Return the plays on which the lead passed directly from one team to the other."""
    slices = build_game_slices(plays)
    with_margin = plays.filter(f"{HAS_SCORE} AND score_margin IS NOT NULL").select(
        "game_id", *PLAY_ORDER, "period", "clock_display", "score_margin"
    )
    lead_changes = slices.scan(
        with_margin, previous={"previous_margin": "score_margin"}
    ).filter(basketball.lead_changed("previous_margin", "score_margin"))
    return slices.scan(
        slices.computed_once(lead_changes), position="change_number"
    ).selectExpr(
        "game_id",
        "play_id",
        "change_number",
        "sequence_number",
        "period",
        "clock_display",
        "previous_margin",
        "score_margin",
        f"{basketball.winner('score_margin', '0')} AS new_leader",
    )


def _add_probability_change(
    plays: DataFrame, predictions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add each play's ``change`` from the previous non-null probability in its game."""
    slices = build_game_slices(plays)
    with_previous = slices.scan(
        scored_plays(plays, predictions, slices, "play_type_text", *extra_columns),
        previous={"probability_before": "home_win_probability"},
    )
    return with_previous.selectExpr(
        "*", "home_win_probability - probability_before AS change"
    )


def find_turning_points(
    plays: DataFrame, predictions: DataFrame, per_game: int = 3
) -> DataFrame:
    """Return each game's plays with the largest win probability change; earlier plays win ties."""
    changes = _add_probability_change(plays, predictions).filter("change IS NOT NULL")
    top_changes = get_top_n_per_key(
        changes, ["game_id"], ["-abs(change)", *PLAY_ORDER], per_game
    )
    return top_changes.selectExpr(
        "game_id",
        "position",
        "play_id",
        "sequence_number",
        "play_type_text",
        "probability_before",
        "home_win_probability AS probability_after",
        "change",
    )


def compute_play_type_impact(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Aggregate absolute win probability changes by play type and game phase."""
    return (
        _add_probability_change(plays, predictions, "seconds_remaining", "scoring_play")
        .groupBy(
            *named_columns(play_type="coalesce(play_type_text, 'unknown')", phase=PHASE)
        )
        .agg(
            *named_columns(
                plays="count(*)",
                scoring_plays="count_if(scoring_play)",
                moves="count(change)",
                mean_move="avg(abs(change))",
                max_move="max(abs(change))",
            )
        )
    )
