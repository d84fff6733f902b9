"""Warehouse audits: row counts, referential integrity, play quality and feed reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import basketball, json_values, named_columns
from hoopline.functions.basketball import HAS_SCORE, IS_ELIGIBLE
from hoopline.operators.documents import FETCH_ORDER
from hoopline.operators.normalize import flatten_plays, parse_summaries
from hoopline.operators.picking import get_last_per_key
from hoopline.operators.plays import build_game_slices
from hoopline.schemas import PLAY_KEY, PLAYS
from hoopline.storage import checkpoint


def warehouse_overview(
    games: DataFrame, plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row of counts and freshness for games, their plays and their predictions.

    Orphaned rows are excluded. ``plays`` counts a play once per prediction, as a left-joined view
    would, and ``distinct_plays`` counts it once.
    """
    per_play = predictions.groupBy(*PLAY_KEY).agg(*named_columns(scores="count(*)"))
    per_game = (
        plays.join(per_play, PLAY_KEY, "left")
        .groupBy("game_id")
        .agg(
            *named_columns(
                plays="sum(coalesce(scores, 1))",
                distinct_plays="count(*)",
                predictions="sum(scores)",
                latest_play_update="max(updated_at)",
            )
        )
    )
    count_columns = ["plays", "distinct_plays", "predictions"]
    return (
        games.select("game_id")
        .join(per_game, "game_id", "left")
        .agg(
            *named_columns(
                games="count(*)",
                **{name: f"coalesce(sum({name}), 0)" for name in count_columns},
                latest_play_update="max(latest_play_update)",
            )
        )
    )


def count_rows_per_game(
    games: DataFrame, plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count the rows per game id in each of the three tables."""
    tables = {"game_rows": games, "play_rows": plays, "prediction_rows": predictions}
    id_dfs = [
        df.selectExpr("game_id", f"'{name}' AS origin") for name, df in tables.items()
    ]
    counts = named_columns(**{name: f"count_if(origin = '{name}')" for name in tables})
    return reduce(DataFrame.union, id_dfs).groupBy("game_id").agg(*counts)


def find_orphans(
    games: DataFrame, plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return plays with no matching game and predictions with no matching play."""
    orphan_plays = build_game_slices(plays).join(
        plays, games.select("game_id"), "left_anti"
    )
    orphan_predictions = predictions.join(plays, PLAY_KEY, "left_anti")
    return orphan_plays.selectExpr(
        "'play_without_game' AS problem", *PLAY_KEY, "'' AS model_path"
    ).unionByName(
        orphan_predictions.selectExpr(
            "'prediction_without_play' AS problem", *PLAY_KEY, "model_path"
        )
    )


def audit_play_quality(plays: DataFrame) -> DataFrame:
    """Count each game's missing play fields and its sequence, score and margin anomalies."""
    with_previous = build_game_slices(plays).scan(
        plays,
        previous={
            "earlier_number": "sequence_number",
            "earlier": f"IF({HAS_SCORE}, struct(home_score, away_score), NULL)",
        },
    )
    sequence_gap = "CAST(sequence_number AS BIGINT) - earlier_number - 1"
    score_decreased = (
        "home_score < earlier.home_score OR away_score < earlier.away_score"
    )
    return with_previous.groupBy("game_id").agg(
        *named_columns(
            plays="count(*)",
            eligible_plays=f"count_if({IS_ELIGIBLE})",
            missing_score=f"count_if(NOT {HAS_SCORE})",
            missing_margin="count_if(score_margin IS NULL)",
            missing_time="count_if(seconds_remaining IS NULL)",
            missing_period="count_if(period IS NULL)",
            wrong_margin="count_if(score_margin != CAST(home_score AS BIGINT) - away_score)",
            repeated_sequence="count_if(sequence_number = earlier_number)",
            sequence_gaps=f"sum(greatest({sequence_gap}, 0))",
            score_drops=f"count_if({HAS_SCORE} AND ({score_decreased}))",
        )
    )


def profile_clock_formats(plays: DataFrame) -> DataFrame:
    """Count plays and parsing problems per stored clock format, such as ``9:9`` or ``9.9``.

    ``unreadable`` counts plays whose clock is not ``M:S``. Of those, ``lost_plays`` have no stored
    seconds, so the model cannot use them; ``lost_scoring_plays`` are the scoring plays among them.
    ``outdated`` counts plays whose stored seconds differ from the value recomputed from a valid
    clock and the period.
    """
    clock_format = (
        r"regexp_replace(regexp_replace(clock_display, r'\d+', '9'), r'\p{L}+', 'a')"
    )
    seconds = basketball.seconds_remaining("clock_display", "period")
    is_invalid_clock = f"NOT {basketball.is_valid_clock('clock_display')}"
    is_unusable = f"{is_invalid_clock} AND seconds_remaining IS NULL"
    return (
        plays.select(
            "*",
            *named_columns(
                clock_format=f"coalesce({clock_format}, 'none')", seconds=seconds
            ),
        )
        .groupBy("clock_format")
        .agg(
            *named_columns(
                plays="count(*)",
                unreadable=f"count_if({is_invalid_clock})",
                lost_plays=f"count_if({is_unusable})",
                lost_scoring_plays=f"count_if({is_unusable} AND scoring_play)",
                outdated="count_if(seconds IS NOT NULL AND NOT seconds <=> seconds_remaining)",
            )
        )
    )


def profile_raw_fields(plays: DataFrame) -> DataFrame:
    """Return frequency and first/last seen times per top-level raw play field and JSON type."""
    fields = json_values.content("parsed", "map<string, variant>")
    total_plays = plays.agg(F.count("*")).scalar()
    return (
        plays.selectExpr(
            "game_id",
            "updated_at",
            f"{json_values.parse_with_sentinel('raw_json')} AS parsed",
        )
        .selectExpr("game_id", "updated_at", f"explode({fields}) AS (field, value)")
        .groupBy("field", *named_columns(json_type=json_values.json_type("value")))
        .agg(
            *named_columns(
                plays="count(*)",
                games="count(DISTINCT game_id)",
                first_seen_at="min(updated_at)",
                last_seen_at="max(updated_at)",
            )
        )
        .withColumn("share", F.col("plays") / total_plays)
        .selectExpr(
            "field",
            "json_type",
            "plays",
            "games",
            "share",
            "first_seen_at",
            "last_seen_at",
        )
    )


def feed_corrections(summaries: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the plays added, changed or withdrawn in each stored game's latest document.

    Upserts overwrite rows silently and never delete, so corrections are only visible in this diff.
    """
    compared_columns = sorted(
        set(PLAYS.columns) - {*PLAY_KEY, "raw_json", "updated_at"}
    )
    values_struct = f"struct({', '.join(compared_columns)})"
    fetches = parse_summaries(summaries).select("game_id", *FETCH_ORDER)
    stored_games = plays.select("game_id").distinct()
    latest_fetches = checkpoint(
        get_last_per_key(fetches, ["game_id"], FETCH_ORDER)
        .join(stored_games, "game_id")
        .select("game_id", "fetch_id")
    )
    # Filter to the latest documents first so that only their plays are parsed.
    responses = summaries.join(latest_fetches, "fetch_id", "left_semi").dropDuplicates(
        ["fetch_id"]
    )
    documents = parse_summaries(responses)

    flattened_plays = flatten_plays(documents).selectExpr(
        *PLAY_KEY, "fetch_id", f"{values_struct} AS sent"
    )
    feed_plays = get_last_per_key(flattened_plays, PLAY_KEY, ["sent.sequence_number"])
    stored_plays = (
        build_game_slices(plays)
        .join(plays, latest_fetches)
        .selectExpr(
            *PLAY_KEY, "fetch_id AS compared_with", f"{values_struct} AS stored"
        )
    )
    change_type = (
        "CASE WHEN stored IS NULL THEN 'added' WHEN sent IS NULL THEN 'withdrawn' END"
    )
    column_diffs = ", ".join(
        f"IF(sent.{name} <=> stored.{name}, NULL, '{name}')"
        for name in compared_columns
    )
    return (
        feed_plays.join(stored_plays, PLAY_KEY, "full")
        .filter("NOT sent <=> stored")
        .selectExpr(
            *PLAY_KEY,
            "coalesce(fetch_id, compared_with) AS fetch_id",
            f"coalesce({change_type}, 'changed') AS change",
            f"IF({change_type} IS NULL, array_compact(array({column_diffs})), array()) AS changed_columns",
        )
    )
