"""Validation of raw feed responses and extraction of events from scoreboards.

A response is a row with ``fetch_id``, ``fetched_at``, ``http_status`` and ``body``. Rows that share
a ``fetch_id`` are duplicates of the same response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import json_values, named_columns
from hoopline.functions.ordered import last_by
from hoopline.operators.picking import get_last_per_key
from hoopline.operators.skew import Slices
from hoopline.schemas import SCOREBOARDS, SUMMARIES

# Responses can share a timestamp, so the fetch id is the tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")
IS_USABLE = "verdict = 'ok'"
# After parsing, the body is only needed for quarantined responses.
BODY_IF_UNUSABLE = f"IF({IS_USABLE}, NULL, body) AS body"

SCOREBOARD_BODY_FIELDS = {"events": "array<struct<id: variant>>"}


def with_verdict(responses: DataFrame, **members: str) -> DataFrame:
    """Add a validation ``verdict`` and the body fields in ``members``, cast to the given types.

    The verdict is ``ok`` for a JSON object delivered with status 200, and otherwise
    ``no_response``, ``http_error``, ``bad_json`` or ``not_object``. A body that fails to parse and
    is long enough to exceed the parser's limits is ``too_large``, since it may still be valid JSON.
    """
    # Use a generator to parse only once; a plain column would be re-evaluated by each filter.
    parsed = f"explode(array(IF(http_status = 200, {json_values.parse_with_sentinel('body')}, NULL)))"
    exceeds_max_length = f"length(body) > {json_values.MAX_STRING_LENGTH}"
    verdict = f"""
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status != 200 THEN 'http_error'
             WHEN _parsed IS NULL AND {exceeds_max_length} THEN 'too_large'
             WHEN NOT {json_values.is_complete_json("_parsed")} THEN 'bad_json'
             WHEN NOT {json_values.is_object("body")} THEN 'not_object'
             ELSE 'ok' END"""
    field_exprs = {
        name: json_values.content("_parsed", data_type, name)
        for name, data_type in members.items()
    }
    return (
        responses.selectExpr("*", f"{parsed} AS _parsed")
        .select("*", *named_columns(verdict=verdict, **field_exprs))
        .drop("_parsed")
    )


def parse_usable_documents(responses: DataFrame, **members: str) -> DataFrame:
    """Return usable responses, replacing the status and body with the fields in ``members``."""
    usable = with_verdict(responses, **members).filter(IS_USABLE)
    return usable.drop("http_status", "body", "verdict")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``fetch_id``, recording the original row count in ``copies``."""
    first_values = {
        name: f"first({name})" for name in responses.columns if name != "fetch_id"
    }
    return responses.groupBy("fetch_id").agg(
        *named_columns(**first_values, copies="count(*)")
    )


def get_unusable_responses(validated: DataFrame) -> DataFrame:
    """Return the deduplicated responses to quarantine, with their verdict and original body."""
    raw_columns = [
        name
        for name in validated.columns
        if name in {*SCOREBOARDS.columns, *SUMMARIES.columns}
    ]
    return deduplicate_responses(
        validated.filter(f"NOT {IS_USABLE}").selectExpr(*raw_columns, "verdict")
    )


def with_play_count(validated: DataFrame) -> DataFrame:
    """Replace each summary's ``plays`` array with its length, or null if it is unusable."""
    play_count = f"IF({IS_USABLE}, coalesce(array_size(plays), 0L), NULL) AS plays"
    return validated.selectExpr("* EXCEPT (plays)", play_count)


def validate_summaries(summaries: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, if it is usable, its number of ``plays``."""
    return with_play_count(with_verdict(summaries, plays="array<struct<>>"))


def drop_superseded(validated: DataFrame) -> DataFrame:
    """Keep each event's latest usable summary, despite later failures, and each failure once."""
    keyed = validated.selectExpr("*", f"IF({IS_USABLE}, NULL, fetch_id) AS _failure")
    return get_last_per_key(
        keyed, ["event_id", "verdict", "_failure"], FETCH_ORDER
    ).drop("_failure")


def with_is_current(validated: DataFrame) -> DataFrame:
    """Add ``is_current`` to stored, validated summaries, flagging each event's latest usable one."""
    latest_fetches = validated.groupBy("event_id").agg(
        *named_columns(_current=last_by("fetch_id", FETCH_ORDER, IS_USABLE))
    )
    joined = Slices.of(validated, ["event_id"], ["fetch_id"]).join(
        validated, latest_fetches
    )
    return joined.selectExpr(
        "* EXCEPT (_current)", "fetch_id <=> _current AS is_current"
    )


def parse_scoreboards(scoreboards: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and ``event_ids``, keeping the body only if unusable."""
    event_ids = (
        f"array_compact(transform(events.id, id -> {json_values.as_identifier('id')}))"
    )
    return with_verdict(scoreboards, **SCOREBOARD_BODY_FIELDS).selectExpr(
        "* EXCEPT (body, events)",
        BODY_IF_UNUSABLE,
        f"IF({IS_USABLE}, {event_ids}, NULL) AS event_ids",
    )


def explode_scoreboard_events(scoreboards: DataFrame) -> DataFrame:
    """Return one row per event entry on a usable scoreboard. Supports streaming DataFrames."""
    return parse_scoreboards(scoreboards).selectExpr(
        "fetch_id", "board_date", "fetched_at", "explode(event_ids) AS event_id"
    )


def aggregate_scoreboard_events(scoreboards: DataFrame) -> DataFrame:
    """Return each day's events with their document count and first/last seen times.

    A scoreboard lists only some of a day's events, so absence from a later one is not a deletion.
    """
    return (
        explode_scoreboard_events(scoreboards)
        .groupBy("board_date", "event_id")
        .agg(
            *named_columns(
                documents="count(DISTINCT fetch_id)",
                first_seen_at="min(fetched_at)",
                last_seen_at="max(fetched_at)",
            )
        )
    )
