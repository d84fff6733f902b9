"""Ingest run tracking: events to load, per-event outcomes and run ledger summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import dates, named_columns
from hoopline.functions.ordered import first_by, last_by
from hoopline.operators.documents import (
    FETCH_ORDER,
    IS_USABLE,
    explode_scoreboard_events,
)
from hoopline.operators.skew import Slices
from hoopline.schemas import PLAY_KEY
from hoopline.storage import checkpoint

# The ledger's source value for a run that did not read any scoreboard.
EVENT_IDS_SOURCE = "event_ids"

_LAST_DAY = "coalesce(end_date, start_date)"
_DAY_RANGE = (
    f"IF(start_date <= {_LAST_DAY}, sequence(start_date, {_LAST_DAY}), array())"
)
_REQUEST_DAY = dates.utc_day("requested_at")


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Return one row per day in each request's inclusive date range.

    A null end date defaults to the start date. A null start date or reversed range yields no rows.
    """
    return requests.selectExpr("request_id", f"explode({_DAY_RANGE}) AS board_date")


def resolve_request_events(requests: DataFrame, scoreboards: DataFrame) -> DataFrame:
    """Return each request's distinct events and their ``origin``.

    Events come from explicit ids (``listed``) and from scoreboards in the date range (``range``).
    A request with neither falls back to the day on which it was made (``today``).
    """
    daily_events = checkpoint(
        explode_scoreboard_events(scoreboards)
        .select("board_date", "event_id")
        .distinct()
    )
    listed_events = requests.selectExpr(
        "request_id", "explode(event_ids) AS event_id", "true AS listed"
    )
    range_events = explode_request_days(requests).join(daily_events, "board_date")
    requested_events = (
        listed_events.filter("event_id IS NOT NULL")
        .unionByName(
            range_events.selectExpr("request_id", "event_id", "false AS listed")
        )
        .groupBy("request_id", "event_id")
        .agg(*named_columns(origin="IF(bool_or(listed), 'listed', 'range')"))
    )
    matched_request_days = explode_request_days(requests).join(
        daily_events.select("board_date").distinct(), "board_date"
    )
    fallback_events = (
        requests.filter("coalesce(array_size(array_compact(event_ids)), 0) = 0")
        .join(matched_request_days, "request_id", "left_anti")
        .selectExpr("request_id", f"{_REQUEST_DAY} AS board_date")
        .join(daily_events, "board_date")
    )
    return requested_events.unionByName(
        fallback_events.selectExpr("request_id", "event_id", "'today' AS origin")
    )


def summarize_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each request's ``requested_events`` count and ledger ``source`` (the days read)."""
    event_counts = events.groupBy("request_id").agg(
        *named_columns(events="count(*)", asked_for="bool_or(origin != 'today')")
    )
    days = f"concat({_DAY_RANGE}, IF(asked_for, array(), array({_REQUEST_DAY})))"
    source = f"nullif(array_join(CAST({days} AS ARRAY<STRING>), ','), '')"
    return requests.join(event_counts, "request_id", "left").selectExpr(
        "request_id",
        f"coalesce({source}, '{EVENT_IDS_SOURCE}') AS source",
        "coalesce(events, 0) AS requested_events",
    )


def with_event_outcomes(events: DataFrame, validated_summaries: DataFrame) -> DataFrame:
    """Add each event's load ``outcome``, based on the validated summaries.

    The outcome is ``loaded``, with the ``fetch_id`` and ``plays_read`` of the latest usable
    response; ``unusable`` if every response failed validation; or ``missing`` if there was none.
    """
    response_stats = validated_summaries.groupBy("event_id").agg(
        *named_columns(
            responses="count(*)",
            latest=last_by("struct(fetch_id, plays)", FETCH_ORDER, IS_USABLE),
        )
    )
    outcome = """
        CASE WHEN responses IS NULL THEN 'missing'
             WHEN latest IS NULL THEN 'unusable'
             ELSE 'loaded' END"""
    return events.join(response_stats, "event_id", "left").selectExpr(
        *events.columns,
        f"{outcome} AS outcome",
        "latest.fetch_id",
        "coalesce(latest.plays, 0) AS plays_read",
    )


def compute_run_totals(outcomes: DataFrame, run_key: str) -> DataFrame:
    """Total each run's loaded events and plays read (duplicates included), with any ``error``."""
    is_failed = "outcome != 'loaded'"
    first_failure = first_by(
        "concat('event ', event_id, ' is ', outcome)", ["event_id"], is_failed
    )
    return outcomes.groupBy(run_key).agg(
        *named_columns(
            successful_events=f"count_if(NOT {is_failed})",
            total_plays="sum(plays_read)",
            error=f"concat(count_if({is_failed}), ' not loaded; the summary of ', {first_failure})",
        )
    )


def summarize_load_changes(
    games: DataFrame, plays: DataFrame, stored_games: DataFrame, stored_plays: DataFrame
) -> DataFrame:
    """Report per event what upserting the flattened games and plays would insert and update."""
    existing_games = stored_games.selectExpr("game_id", "true AS known")
    existing_plays = stored_plays.selectExpr(*PLAY_KEY, "true AS known")
    play_counts = (
        plays.select("event_id", *PLAY_KEY)
        .join(existing_plays, PLAY_KEY, "left")
        .distinct()
        .groupBy("event_id")
        .agg(
            *named_columns(inserted="count_if(known IS NULL)", replaced="count(known)")
        )
    )
    return (
        Slices.of(games, ["game_id"], ["event_id"])
        .join(games, existing_games, "left")
        .join(play_counts, "event_id", "left")
        .selectExpr(
            "event_id",
            "game_id",
            "known IS NULL AS new_game",
            "coalesce(inserted, 0) AS plays_inserted",
            "coalesce(replaced, 0) AS plays_replaced",
        )
    )


def find_days_to_reingest(runs: DataFrame) -> DataFrame:
    """Summarize runs per scoreboard day, flagging days whose latest run did not succeed."""
    latest_first = [*dates.newest_first("started_at"), "run_id"]
    return (
        runs.selectExpr("*", "explode(array_distinct(split(source, ','))) AS piece")
        .selectExpr(
            "run_id",
            "started_at",
            "status",
            f"{dates.parse_day('piece')} AS board_date",
        )
        .filter("board_date IS NOT NULL")
        .groupBy("board_date")
        .agg(
            *named_columns(
                runs="count(*)",
                successful_runs="count_if(status = 'success')",
                failed_runs="count_if(status = 'failed')",
                latest=first_by("struct(run_id, started_at, status)", latest_first),
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.run_id AS last_run_id",
            "latest.started_at AS last_started_at",
            "latest.status AS last_status",
            "latest.status != 'success' AS needs_rerun",
        )
    )
