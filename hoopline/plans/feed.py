"""Queries that turn ingest requests and feed responses into normalized games and plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.jobs import fetch, ingest
from hoopline.operators import audits, documents, ingest_runs, normalize
from hoopline.operators.skew import scan_in_order
from hoopline.plans.workspace import Workspace
from hoopline.schemas import INGEST_REQUESTS, PLAYS, SCOREBOARDS, SUMMARIES
from hoopline.sources.feed import make_replay_feed
from hoopline.sources.tables import read_table, read_tables


def _parse_distinct_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, SUMMARIES).filter("http_status = 200")
    return normalize.parse_summaries(responses.dropDuplicates(["fetch_id"]))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each ingest request into the scoreboard days it covers."""
    return ingest_runs.explode_request_days(
        read_table(spark, data_dir, INGEST_REQUESTS)
    )


def scoreboard_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events listed for each day in the landed scoreboards."""
    return documents.aggregate_scoreboard_events(
        read_table(spark, data_dir, SCOREBOARDS)
    )


def resolve_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events each ingest request must load, numbered in processing order."""
    events = ingest_runs.resolve_request_events(
        *read_tables(spark, data_dir, INGEST_REQUESTS, SCOREBOARDS)
    )
    return scan_in_order(events, ["request_id"], ["event_id"], position="position")


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every event's summary from a replay of the recorded responses, with retries."""
    workspace = Workspace(spark, data_dir)
    recorded_responses = workspace.table(SUMMARIES)
    feed = make_replay_feed(recorded_responses, "event_id", fetch.MAX_ATTEMPTS)
    report = fetch.fetch(
        recorded_responses.selectExpr("event_id AS key"),
        feed,
        workspace.landing,
        pause=0,
    )
    return report.withColumnRenamed("key", "event_id")


def validate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine every landed summary, and flag the current summary for each event."""
    workspace = Workspace(spark, data_dir)
    return ingest.sort_summaries(
        workspace.table(SUMMARIES), workspace.path("summaries")
    )


def normalize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the header of each valid summary into one typed game row."""
    games = normalize.flatten_games(_parse_distinct_summaries(spark, data_dir))
    return games.drop("event_id", "fetched_at")


def normalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid summary into one typed row per play."""
    plays = normalize.flatten_plays(_parse_distinct_summaries(spark, data_dir))
    return plays.drop("event_id", "fetched_at")


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that the feed has added, updated or deleted since their game was stored."""
    return audits.feed_corrections(*read_tables(spark, data_dir, SUMMARIES, PLAYS))


def raw_play_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the stored raw plays to detect schema drift in the feed."""
    return audits.profile_raw_fields(read_table(spark, data_dir, PLAYS))
