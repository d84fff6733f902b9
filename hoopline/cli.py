"""Run warehouse jobs, streaming jobs and predefined queries from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.jobs import (
    archive,
    cleanup,
    fetch,
    ingest,
    publishing,
    refresh,
    repair,
    scoring,
    training,
)
from hoopline.model.boosted import Boosting, WinModel
from hoopline.operators.requests import STATE_COLUMNS, validate_states
from hoopline.operators.splits import SEED, TEST_SIZE
from hoopline.plans.catalog import discover_queries
from hoopline.schemas import (
    PREDICTION_BATCHES,
    PREDICTION_REQUESTS,
    SCOREBOARDS,
    SUMMARIES,
)
from hoopline.session import build_session, create_local_df
from hoopline.sources import snapshot
from hoopline.sources.feed import DEFAULT_CONNECTIONS, make_url_feed
from hoopline.sources.keyed_table import DEFAULT_ROWS_PER_FILE
from hoopline.sources.landing import Landing
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming import serving
from hoopline.streaming.runner import StreamOptions
from hoopline.streaming.warehouse import ingest_summaries, merge_scores

# Maps each command parameter to its argparse type and help text.
_CLI_OPTIONS = {
    "warehouse": (str, "folder of the warehouse"),
    "landing": (str, "folder in which input files land"),
    "tables": (str, "folder with one <table>.parquet per table; a warehouse is one"),
    "rows_per_file": (int, "most rows in a file of each table that is created"),
    "start_date": (dt.date.fromisoformat, "first day, as YYYY-MM-DD"),
    "end_date": (dt.date.fromisoformat, "last day, if not the first"),
    "event_id": (str, "event to load; may be repeated"),
    "scoreboard_url": (str, "address of a day's scoreboard, with {key} for YYYYMMDD"),
    "summary_url": (str, "address of an event's summary, with {key} for its id"),
    "connections": (int, "tasks that call the feed at the same time"),
    "run_folder": (str, "folder for this run's progress; name it again to resume"),
    "model_path": (str, "folder of the saved model"),
    "min_games": (int, "fewest games to train on"),
    "test_size": (float, "share of the games to hold out"),
    "seed": (int, "seed of the split and the fit"),
    "trees": (int, "number of boosted trees"),
    "partitions": (int, "fewest partitions of the training examples"),
    "game_id": (str, "limit the work to this game"),
    "status": (str, "status of the games to delete"),
    "period": (int, "period of the game, 5 and up in overtime"),
    "seconds_remaining": (int, "seconds left in regulation or in the overtime"),
    "home_score": (int, "points of the home team"),
    "away_score": (int, "points of the away team"),
    "scoring_play": (bool, "the last play scored"),
    "games_csv": (str, "CSV file or folder of games"),
    "plays_csv": (str, "CSV file or folder of scored plays"),
    "output": (str, "folder for the results"),
    "interval": (
        str,
        "keep running and look for input this often, such as '10 seconds'",
    ),
    "name": (str, "name of the query; leave out to list them"),
}


def _print_json(value: object) -> None:
    print(json.dumps(value, indent=2, default=str))


def init(
    spark: SparkSession,
    warehouse: str,
    tables: str | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> None:
    """Create a warehouse, optionally importing Parquet tables, or update an existing one."""
    target = Warehouse(spark, warehouse, rows_per_file)
    if tables:
        target.import_tables(tables)
    target.prepare()
    target.inventory().select("table_name", "row_count").show(truncate=False)


def download(
    spark: SparkSession,
    landing: str,
    run_folder: str,
    scoreboard_url: str,
    summary_url: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    event_id: Sequence[str] = (),
    connections: int = DEFAULT_CONNECTIONS,
) -> int:
    """Download scoreboards and summaries to the landing zone. Defaults to today."""
    feeds = [make_url_feed(url, connections) for url in (scoreboard_url, summary_url)]
    downloader = fetch.FeedDownloader(*feeds, Landing(spark, landing), run_folder)
    discovery = ingest.discover(
        spark, downloader.responses, start_date, end_date, event_ids=event_id
    )
    downloader.responses(SUMMARIES, discovery.events)
    report_df = downloader.report(SCOREBOARDS).union(downloader.report(SUMMARIES))
    totals = report_df.selectExpr(
        "count_if(ok) AS fetched", "count_if(NOT ok) AS failed"
    ).first()
    _print_json(totals.asDict())
    return int(totals.failed > 0)


def fetch_and_load(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    run_folder: str,
    scoreboard_url: str,
    summary_url: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    event_id: Sequence[str] = (),
    connections: int = DEFAULT_CONNECTIONS,
) -> int:
    """Download and ingest in one logged run, which fails if a date or event cannot be fetched."""
    feeds = [make_url_feed(url, connections) for url in (scoreboard_url, summary_url)]
    downloader = fetch.FeedDownloader(*feeds, Landing(spark, landing), run_folder)
    target = Warehouse(spark, warehouse)
    entry = ingest.fetch_and_ingest(
        target, downloader, start_date, end_date, event_ids=event_id
    ).entry
    _print_json(entry.asDict())
    return int(entry.status != "success")


def load(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    event_id: Sequence[str] = (),
) -> int:
    """Ingest summaries from the landing zone by date or event id. Defaults to today."""
    target = Warehouse(spark, warehouse)
    source = Landing(spark, landing)
    entry = ingest.backfill(
        target, source, start_date, end_date, event_ids=event_id
    ).entry
    _print_json(entry.asDict())
    return int(entry.status != "success")


def train(
    spark: SparkSession,
    warehouse: str,
    model_path: str,
    output: str,
    min_games: int = training.MIN_GAMES,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    trees: int = Boosting.trees,
    partitions: int = Boosting.partitions,
) -> None:
    """Train and save the win model, write its reports and record the run."""
    source = Warehouse(spark, warehouse)
    metrics = training.train(
        source.plays.read(),
        model_path,
        output,
        runs=source.training_runs,
        min_games=min_games,
        test_size=test_size,
        settings=Boosting(trees=trees, seed=seed, partitions=partitions),
    )
    _print_json(metrics.first().asDict())


def score(
    spark: SparkSession, warehouse: str, model_path: str, game_id: str | None = None
) -> None:
    """Score the warehouse's plays with a saved model."""
    _print_json(
        asdict(
            scoring.score_warehouse(Warehouse(spark, warehouse), model_path, game_id)
        )
    )


def rescore(spark: SparkSession, warehouse: str, model_path: str) -> None:
    """Score only the games with missing or stale predictions."""
    target = Warehouse(spark, warehouse)
    _print_json(
        asdict(
            scoring.rescore_stale_games(
                target.plays.read(), target.predictions, model_path
            )
        )
    )


def predict(
    spark: SparkSession,
    model_path: str,
    period: int,
    seconds_remaining: int,
    home_score: int,
    away_score: int,
    scoring_play: bool = False,
) -> int:
    """Print the features and home-win probability for a single game state."""
    values = (period, seconds_remaining, home_score, away_score, scoring_play)
    columns = {name: PREDICTION_REQUESTS.columns[name] for name in STATE_COLUMNS}
    state_df = validate_states(create_local_df(spark, [values], columns))
    if violations := state_df.first().violations:
        _print_json({"out_of_bounds": violations})
        return 1
    scored_df = WinModel.load(spark, model_path).score_states(
        state_df.select(*STATE_COLUMNS)
    )
    _print_json(scored_df.first().asDict())
    return 0


def export(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the CSV snapshot of games and scored plays."""
    source = Warehouse(spark, warehouse)
    tables = (source.games.read(), source.plays.read(), source.predictions.read())
    publishing.export_snapshot(*tables, output)


def report(spark: SparkSession, games_csv: str, plays_csv: str, output: str) -> None:
    """Build the season dashboard tables from a CSV snapshot."""
    games = snapshot.read_csv_by_header(spark, games_csv, snapshot.GAME_RECORDS)
    plays = snapshot.read_csv_by_header(spark, plays_csv, snapshot.PLAY_RECORDS)
    tie_breaker = "play_id" if "play_id" in plays.columns else "line_id"
    _print_json(
        publishing.write_season_report(games, plays, output, tie_breaker)["kpis"]
        .first()
        .asDict()
    )


def refresh_season(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    run_folder: str,
    output: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    trees: int = Boosting.trees,
    partitions: int = Boosting.partitions,
) -> None:
    """Ingest, train, score and export in one resumable run."""
    locations = (
        Warehouse(spark, warehouse),
        Landing(spark, landing),
        run_folder,
        output,
    )
    settings = Boosting(trees=trees, partitions=partitions)
    stages = refresh.refresh_season(*locations, start_date, end_date, settings=settings)
    _print_json({"stages_run": stages})


def import_season(
    spark: SparkSession, warehouse: str, games_csv: str, plays_csv: str
) -> None:
    """Import a past season's CSV snapshot into the games, plays and predictions tables."""
    games = snapshot.read_csv_by_header(spark, games_csv, snapshot.GAME_RECORDS)
    plays = snapshot.read_csv_by_header(spark, plays_csv, snapshot.PLAY_RECORDS).drop(
        "play_id"
    )
    result = archive.import_season(Warehouse(spark, warehouse), games, plays)
    _print_json({"rejected_plays": result.rejected_plays.count()})


def repair_plays(spark: SparkSession, warehouse: str) -> None:
    """Reparse every play from its raw JSON and update the rows that differ."""
    results_df = repair.repair_plays(Warehouse(spark, warehouse).plays)
    _print_json(dict(results_df.groupBy("outcome").count().collect()))


def delete_games(spark: SparkSession, warehouse: str, status: str) -> None:
    """Delete games with the given status, along with their plays and predictions."""
    cleanup.delete_games(Warehouse(spark, warehouse), F.col("status") == status)


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the small files produced by repeated loads."""
    _print_json(
        {
            table.spec.name: table.compact()
            for table in Warehouse(spark, warehouse).tables
        }
    )


def follow_feed(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    run_folder: str,
    interval: str | None = None,
) -> None:
    """Stream summaries from the landing zone and upsert them into the warehouse."""
    summaries = Landing(spark, landing).stream(SUMMARIES)
    options = StreamOptions(run_folder, interval)
    ingest_summaries(summaries, Warehouse(spark, warehouse), options).awaitTermination()


def follow_scores(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    run_folder: str,
    interval: str | None = None,
) -> None:
    """Stream prediction batches from the landing zone and upsert them into the warehouse."""
    batches = Landing(spark, landing).stream(PREDICTION_BATCHES)
    options = StreamOptions(run_folder, interval)
    merge_scores(batches, Warehouse(spark, warehouse), options).awaitTermination()


def answer(
    spark: SparkSession,
    model_path: str,
    landing: str,
    run_folder: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Serve prediction requests as they arrive in the landing zone."""
    model = WinModel.load(spark, model_path)
    requests = Landing(spark, landing).stream(PREDICTION_REQUESTS)
    options = StreamOptions(run_folder, interval)
    serving.serve_requests(requests, lambda: model, output, options).awaitTermination()


def query(
    spark: SparkSession,
    name: str | None = None,
    tables: str = ".",
    output: str | None = None,
) -> int:
    """Run a predefined query and show its first rows, or write the full result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        for query_name, query_fn in sorted(queries.items()):
            print(f"{query_name:30} {query_fn.__doc__.splitlines()[0]}")
        return int(name is not None)
    result: DataFrame = queries[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()
    return 0


COMMANDS = (
    init,
    download,
    fetch_and_load,
    load,
    train,
    score,
    rescore,
    predict,
    export,
    report,
    refresh_season,
    import_season,
    repair_plays,
    delete_games,
    compact,
    follow_feed,
    follow_scores,
    answer,
    query,
)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add one option per command parameter; parameters without a default are required."""
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag, (arg_type, help_text) = f"--{name.replace('_', '-')}", _CLI_OPTIONS[name]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default == ():
            parser.add_argument(
                flag, type=arg_type, action="append", default=[], help=help_text
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True, help=help_text)
        else:
            suffix = "" if parameter.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text + suffix
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return command(SparkSession.getActiveSession() or build_session(), **options) or 0
