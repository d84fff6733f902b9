"""Jobs that modify a working copy of the warehouse and return the resulting data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.functions.basketball import IS_ELIGIBLE, PLAY_ORDER
from hoopline.jobs import archive, cleanup, fetch, ingest, refresh, repair, scoring
from hoopline.model.boosted import Boosting
from hoopline.operators import audits, documents, ingest_runs
from hoopline.operators.games import final_score_aggregates, with_play_totals
from hoopline.operators.normalize import read_summaries
from hoopline.operators.predictions import build_trajectory_aggregates
from hoopline.plans.workspace import Workspace
from hoopline.schemas import (
    GAMES,
    INGEST_REQUESTS,
    INGEST_RUNS,
    PLAY_KEY,
    PLAYS,
    PREDICTION_BATCHES,
    PREDICTIONS,
    SCOREBOARDS,
    SNAPSHOT_LINES,
    SUMMARIES,
)
from hoopline.session import run_concurrently
from hoopline.sources.feed import make_replay_feed, make_paged_replay_feed
from hoopline.sources.ledger import IngestEntries
from hoopline.sources.snapshot import (
    GAME_RECORDS,
    PLAY_RECORDS,
    parse_archive_lines,
    read_export,
)
from hoopline.storage import checkpoint


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days with scoreboards and report what the run loaded for each game."""
    workspace = Workspace(spark, data_dir)
    warehouse, landing, date_range = run_concurrently(
        spark,
        lambda: workspace.warehouse(GAMES, PLAYS, INGEST_RUNS),
        lambda: workspace.land(SCOREBOARDS, SUMMARIES),
        workspace.scoreboard_range,
    )
    run = ingest.backfill(warehouse, landing, *date_range)

    is_loaded = F.col("updated_at").eqNullSafe(run.loaded_at).alias("loaded")
    return with_play_totals(
        warehouse.games.read().select(
            "game_id", "game_date", "short_name", "status", is_loaded
        ),
        warehouse.plays.read().select("*", is_loaded),
        counts={
            "plays": "true",
            "loaded_plays": "loaded",
            "eligible_plays": IS_ELIGIBLE,
        },
    )


def fetch_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and ingest all days from the replay feed in one run and return daily results."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(GAMES, PLAYS, INGEST_RUNS)
    scoreboards = workspace.table(SCOREBOARDS).selectExpr(
        "*", f"{fetch.DAY_KEY} AS day"
    )
    downloader = fetch.FeedDownloader(
        make_paged_replay_feed(scoreboards, "day", fetch.MAX_ATTEMPTS),
        make_replay_feed(workspace.table(SUMMARIES), "event_id", fetch.MAX_ATTEMPTS),
        workspace.landing,
        workspace.path("run"),
        pause=0,
    )
    first_day, last_day = workspace.scoreboard_range()
    run = ingest.fetch_and_ingest(
        warehouse, downloader, first_day, last_day, today=last_day
    )

    landed = workspace.landing.read(SCOREBOARDS).filter(
        F.col("board_date") <= F.lit(last_day)
    )
    count_exprs = {
        "listed_events": "count(*)",
        "loaded_events": "count_if(outcome = 'loaded')",
        "plays_read": "sum(plays_read)",
    }
    listed_events = (
        documents.explode_scoreboard_events(landed)
        .select("board_date", "event_id")
        .distinct()
    )
    daily_counts = (
        listed_events.join(run.events, "event_id")
        .groupBy("board_date")
        .agg(*named_columns(**count_exprs))
    )
    return (
        landed.selectExpr("board_date", f"{fetch.DAY_KEY} AS key")
        .distinct()
        .join(downloader.report(SCOREBOARDS), "key")
        .join(daily_counts, "board_date", "left")
        .fillna(0, list(count_exprs))
        .select(
            "board_date",
            "ok",
            "attempts",
            *count_exprs,
            F.lit(run.entry.status).alias("run_status"),
            F.lit(warehouse.games.read().count()).cast("bigint").alias("stored_games"),
            F.lit(warehouse.plays.read().count()).cast("bigint").alias("stored_plays"),
        )
    )


def ingest_listed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the events listed by ID in ingest requests and report the changes per event."""
    workspace = Workspace(spark, data_dir)
    warehouse, landing = run_concurrently(
        spark,
        lambda: workspace.warehouse(GAMES, PLAYS, INGEST_RUNS),
        lambda: workspace.land(SUMMARIES),
    )
    requested_events = workspace.table(INGEST_REQUESTS).selectExpr(
        "explode(event_ids) AS event_id"
    )
    return ingest.ingest_events(warehouse, landing, requested_events).events.selectExpr(
        "event_id",
        "outcome",
        "fetch_id",
        "game_id",
        "new_game",
        "plays_read",
        "plays_inserted",
        "plays_replaced",
    )


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one ledger run per ingest request, processing all requests in a single pass."""
    workspace = Workspace(spark, data_dir)
    requests = workspace.table(INGEST_REQUESTS)
    events = checkpoint(
        ingest_runs.resolve_request_events(requests, workspace.table(SCOREBOARDS))
    )
    runs = ingest_runs.summarize_requests(requests, events)
    with IngestEntries(workspace.warehouse(INGEST_RUNS).ingest_runs, runs) as tracker:
        validated = documents.validate_summaries(workspace.table(SUMMARIES))
        closed_runs = tracker.close(
            ingest_runs.with_event_outcomes(events, validated), by="request_id"
        )
    return closed_runs.selectExpr(
        "request_id",
        "run_id",
        "source",
        "requested_events",
        "successful_events",
        "total_plays",
        "status",
        "error",
    )


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed summaries into the games table and return the table."""
    workspace = Workspace(spark, data_dir)
    games = workspace.warehouse(GAMES).games
    ingest.merge_games(games, read_summaries(workspace.table(SUMMARIES)))
    return games.read()


def upsert_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed summaries into the plays table and return it without the raw JSON."""
    workspace = Workspace(spark, data_dir)
    plays = workspace.warehouse(PLAYS).plays
    ingest.merge_plays(plays, read_summaries(workspace.table(SUMMARIES)))
    return plays.read().drop("raw_json")


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all prediction batches into the predictions table and return the table."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(PREDICTIONS)
    batches = workspace.table(PREDICTION_BATCHES)
    plays = workspace.table(PLAYS)
    scoring.merge_score_batches(warehouse, batches, "all-batches", plays)
    return warehouse.predictions.read()


def import_archived_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived snapshot and return stored and rejected row counts per game."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(GAMES, PLAYS, PREDICTIONS)
    lines = workspace.table(SNAPSHOT_LINES)
    records = [
        parse_archive_lines(lines, spec) for spec in (GAME_RECORDS, PLAY_RECORDS)
    ]
    run = archive.import_season(warehouse, *records)

    def count_per_game(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("game_id").agg(F.count("*").alias(count_col))

    is_imported = F.col("updated_at").eqNullSafe(run.imported_at).alias("imported")
    games = warehouse.games.read().select(
        "game_id", "game_date", "short_name", "status", is_imported
    )
    count_conditions = {"plays": "true", "eligible_plays": IS_ELIGIBLE}
    return (
        with_play_totals(games, warehouse.plays.read(), count_conditions)
        .join(
            count_per_game(warehouse.predictions.read(), "predictions"),
            "game_id",
            "left",
        )
        .join(count_per_game(run.rejected_plays, "rejected_plays"), "game_id", "left")
        .fillna(0, ["predictions", "rejected_plays"])
        .select(
            *games.columns, "plays", "predictions", "eligible_plays", "rejected_plays"
        )
    )


def repair_plays_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse each play from its raw JSON and return it with its outcome and changed columns."""
    plays = Workspace(spark, data_dir).warehouse(PLAYS).plays
    repair_results = repair.repair_plays(plays)
    repaired = plays.read().drop("raw_json", "updated_at")
    return repaired.join(repair_results, PLAY_KEY, "left").selectExpr(
        *repaired.columns,
        "coalesce(outcome, 'unchanged') AS outcome",
        "coalesce(changed_columns, array()) AS changed_columns",
    )


def cascade_delete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete canceled games and their dependent rows, then count the remaining rows per game."""
    warehouse = Workspace(spark, data_dir).warehouse(GAMES, PLAYS, PREDICTIONS)
    cleanup.delete_games(warehouse, F.col("status") == "CANCELED")
    return audits.count_rows_per_game(
        warehouse.games.read(), warehouse.plays.read(), warehouse.predictions.read()
    )


def refresh_season(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Ingest, train, score and export, then summarize each game from the exported files."""
    workspace = Workspace(spark, data_dir)
    snapshot_dir = workspace.path("snapshot")
    refresh.refresh_season(
        workspace.warehouse(),
        workspace.land(SCOREBOARDS, SUMMARIES),
        workspace.path("run"),
        snapshot_dir,
        *workspace.scoreboard_range(),
        settings=settings,
    )
    exported = read_export(spark, snapshot_dir)
    trajectory_aggs = build_trajectory_aggregates("home_win_probability", PLAY_ORDER)
    return with_play_totals(
        exported.games.select("game_id", "status"),
        exported.plays,
        counts={
            "total_plays": "true",
            "scored_plays": "home_win_probability IS NOT NULL",
        },
        **final_score_aggregates(),
        final_home_win_probability=trajectory_aggs["final_home_win_probability"],
    )
