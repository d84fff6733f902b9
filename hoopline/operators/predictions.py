"""Joins between plays and stored predictions.

Several models may have scored a game. Reports use only the latest model: the one that scored the
game most recently, with ties broken by smallest path. Plays that model missed have a null
probability. There is no fallback to older models, as mixing them would add spurious timeline jumps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions import dates, named_columns
from hoopline.functions.basketball import IS_ELIGIBLE, PLAY_ORDER
from hoopline.functions.ordered import first_by, last_by, struct_of
from hoopline.operators.skew import Slices, join_groups
from hoopline.schemas import PLAY_KEY
from hoopline.storage import checkpoint

_HAS_PLAY = "sequence_number IS NOT NULL"
# Sum the high and low 32 bits of each hash separately to avoid 64-bit overflow.
_PLAY_IDS_CHECKSUM = f"""struct(
    count(*), sum(shiftright(xxhash64(play_id), 32)), sum(xxhash64(play_id) & {2**32 - 1}))"""


def get_latest_models(predictions: DataFrame, **aggregates: str) -> DataFrame:
    """Return each game's model count and its latest model's path, scoring time and ``aggregates``.

    Aggregating every model before selecting the latest avoids a second scan of the predictions
    and a join on the game id.
    """
    latest_model = first_by(
        struct_of(["model_path", "last_scored_at", *aggregates]),
        [*dates.newest_first("last_scored_at"), "model_path"],
    )
    return (
        predictions.groupBy("game_id", "model_path")
        .agg(*named_columns(last_scored_at="max(scored_at)", **aggregates))
        .groupBy("game_id")
        .agg(*named_columns(models="count(*)", latest=latest_model))
        .selectExpr("game_id", "models", "latest.*")
    )


def compute_model_coverage(predictions: DataFrame) -> DataFrame:
    """Compute each model's scoring totals and the number of games for which it is the latest.

    A model that is not the latest for any game appears in no report, so its predictions can be retired.
    """
    active_models = (
        get_latest_models(predictions)
        .groupBy("model_path")
        .agg(*named_columns(latest_games="count(*)"))
    )
    aggregates = named_columns(
        predictions="count(*)",
        games="count(DISTINCT game_id)",
        last_scored_at="max(scored_at)",
    )
    model_totals = predictions.groupBy("model_path").agg(*aggregates)
    return model_totals.join(active_models, "model_path", "left").fillna(
        0, ["latest_games"]
    )


def add_latest_probability(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each play's ``home_win_probability`` from its game's latest model, or null if unscored."""
    latest_models = get_latest_models(predictions).selectExpr(
        "game_id", "model_path AS latest_model"
    )
    latest_predictions = (
        Slices.of(predictions, ["game_id"], ["play_id"])
        .join(predictions, latest_models)
        .filter("model_path = latest_model")
    )
    return plays.join(
        latest_predictions.select(*PLAY_KEY, "home_win_probability"), PLAY_KEY, "left"
    )


def build_trajectory_aggregates(
    probability: str, order: Sequence[str]
) -> dict[str, str]:
    """Build aggregate expressions that summarize the trajectory of a game's non-null probabilities."""
    is_not_null = f"{probability} IS NOT NULL"
    return {
        "opening_home_win_probability": first_by(probability, order, is_not_null),
        "final_home_win_probability": last_by(probability, order, is_not_null),
        "lowest_home_win_probability": f"min({probability})",
        "highest_home_win_probability": f"max({probability})",
        "win_probability_swing": f"max({probability}) - min({probability})",
        "scored_plays": f"count({probability})",
    }


def summarize_probability_trajectory(
    plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Apply ``build_trajectory_aggregates`` to the latest model of each game that has a prediction."""
    aggregates = build_trajectory_aggregates(
        f"IF({_HAS_PLAY}, home_win_probability, NULL)", PLAY_ORDER
    )
    joined = predictions.join(plays, PLAY_KEY, "left")
    return get_latest_models(joined, **aggregates).select("game_id", *aggregates)


def get_latest_probability(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each game's latest model with the last play it scored and that play's probability."""
    last_play = last_by(
        "struct(play_id, sequence_number, home_win_probability)", PLAY_ORDER, _HAS_PLAY
    )
    joined = predictions.join(plays, PLAY_KEY, "left")
    return get_latest_models(joined, play=last_play).selectExpr(
        "* EXCEPT (play)", "play.*"
    )


def _find_backlog_candidates(
    eligible_plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the games that may need scoring, with their latest model.

    A game is skipped if that model scored exactly its eligible plays, none before the game's last
    update. The two sets of play ids are compared by count and by the sums of their 64-bit hashes.
    """
    eligible_totals = eligible_plays.groupBy("game_id").agg(
        *named_columns(
            eligible_plays="count(*)",
            known_plays=f"count_if(play_id IS NOT NULL AND {_HAS_PLAY})",
            eligible_ids=_PLAY_IDS_CHECKSUM,
            last_updated_at="max(updated_at)",
        )
    )
    latest_models = get_latest_models(
        predictions, scored_ids=_PLAY_IDS_CHECKSUM, first_scored_at="min(scored_at)"
    )
    return (
        eligible_totals.join(latest_models, "game_id", "left")
        .filter("""eligible_ids IS DISTINCT FROM scored_ids
            OR known_plays < eligible_plays OR first_scored_at < last_updated_at""")
        .select("game_id", "models", "model_path", "eligible_plays")
    )


def find_scoring_backlog(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the games whose latest model missed an eligible play or scored it before an update.

    Per-game totals benefit from partial aggregation, so they are checked first and only the
    remaining candidates are compared play by play.
    """
    eligible_plays = plays.filter(IS_ELIGIBLE)
    candidates = checkpoint(_find_backlog_candidates(eligible_plays, predictions))
    scored_candidates = candidates.filter("models > 0").selectExpr(
        "game_id", "model_path AS latest_model"
    )
    game_count = scored_candidates.count()
    candidate_plays, candidate_predictions = (
        join_groups(df, scored_candidates, ["game_id"], ["play_id"], game_count)
        for df in (eligible_plays, predictions)
    )
    coverage = (
        candidate_predictions.filter("model_path <=> latest_model")
        .join(candidate_plays, PLAY_KEY)
        .groupBy("game_id")
        .agg(
            *named_columns(
                scored=f"count_if({_HAS_PLAY})",
                stale="count_if(scored_at < updated_at)",
            )
        )
    )
    return (
        candidates.join(coverage, "game_id", "left")
        .selectExpr(
            "game_id",
            "model_path",
            "eligible_plays",
            "eligible_plays - coalesce(scored, 0) AS unscored_plays",
            "coalesce(stale, 0) AS stale_plays",
        )
        .filter("unscored_plays > 0 OR stale_plays > 0")
    )


def flag_known_plays(scores: DataFrame, plays: DataFrame) -> DataFrame:
    """Add a ``has_play`` flag to incoming scores, indicating whether the referenced play exists."""
    joined = scores.join(
        plays.selectExpr(*PLAY_KEY, "true AS _known"), PLAY_KEY, "left"
    )
    return joined.selectExpr(*scores.columns, "_known IS NOT NULL AS has_play")
