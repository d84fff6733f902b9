"""Batch and request scoring with a saved model, and merging of incoming score batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.model.boosted import WinModel
from hoopline.operators.features import FEATURES
from hoopline.operators.plays import join_games
from hoopline.operators.predictions import flag_known_plays, find_scoring_backlog
from hoopline.operators.requests import validate_requests
from hoopline.schemas import PREDICTION_BATCHES, PREDICTION_REQUESTS, TableSpec
from hoopline.sources.ledger import utc_now
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import scratch_tables

RESPONSES = TableSpec(
    "responses",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "home_win_probability": "double",
        "model_path": "string",
        "features": "map<string, double>",
    },
)
REJECTIONS = TableSpec(
    "rejected", {**PREDICTION_REQUESTS.columns, "violations": "array<string>"}
)


@dataclass(frozen=True)
class ScoringRun:
    """Summary of a scoring run. ``game_id`` is set if the run was limited to one game."""

    model_path: str
    scored_rows: int
    game_id: str | None = None


def _next_timestamp(timestamps_df: DataFrame) -> Column:
    """Return max(now, latest timestamp + 1 microsecond), to tolerate clock skew between writers."""
    next_micros = F.unix_micros(F.max(timestamps_df[0])) + 1
    (micros,) = timestamps_df.select(
        F.greatest(next_micros, F.unix_micros(F.lit(utc_now())))
    ).first()
    return F.timestamp_micros(F.lit(micros))


def score_warehouse(
    warehouse: Warehouse,
    model_path: str,
    game_id: str | None = None,
    as_latest: bool = False,
) -> ScoringRun:
    """Score the eligible plays of one game or all games, and upsert the probabilities.

    ``scored_at`` is set to the run time. ``as_latest`` advances it past any stored future
    timestamp, which guarantees that this model becomes the latest for every game it scores.
    """
    warehouse.plays.prepare()
    return score_plays(
        warehouse.plays.read(), warehouse.predictions, model_path, game_id, as_latest
    )


def score_plays(
    plays: DataFrame,
    predictions: KeyedTable,
    model_path: str,
    game_id: str | None = None,
    as_latest: bool = False,
) -> ScoringRun:
    """Score plays from any source and upsert the probabilities. See ``score_warehouse``."""
    model = WinModel.load(plays.sparkSession, model_path)
    predictions.prepare()
    if game_id is not None:
        plays = plays.filter(F.col("game_id") == game_id)
    scored_at = F.lit(utc_now())
    if as_latest:
        scored_at = _next_timestamp(predictions.read(game_id).select("scored_at"))
    scores_df = model.score_plays(plays).withColumn("scored_at", scored_at)
    return ScoringRun(
        model_path, predictions.upsert(scores_df, model_path=model_path), game_id
    )


def rescore_stale_games(
    plays: DataFrame, predictions: KeyedTable, model_path: str
) -> ScoringRun:
    """Rescore each game in the scoring backlog in full, so its timeline uses a single model."""
    model = WinModel.load(plays.sparkSession, model_path)
    predictions.prepare()
    existing_df = predictions.read()
    with scratch_tables(plays.sparkSession) as materialize:
        backlog_df = materialize(
            find_scoring_backlog(plays, existing_df).select("game_id")
        )
        scores_df = model.score_plays(
            join_games(plays, backlog_df, backlog_df.count(), "left_semi")
        )
        # Scores older than a stored timestamp would leave their games in the backlog.
        scored_at = _next_timestamp(
            plays.select("updated_at").union(existing_df.select("scored_at"))
        )
        scores_df = scores_df.withColumn("scored_at", scored_at)
        rows_written = predictions.upsert(scores_df, model_path=model_path)
    return ScoringRun(model_path, rows_written)


def merge_score_batches(
    warehouse: Warehouse,
    batches_df: DataFrame,
    run_id: str,
    plays: DataFrame | None = None,
) -> None:
    """Upsert score batches, keeping the latest score per key regardless of arrival order.

    Scores with no match in ``plays`` (the warehouse's plays by default) are quarantined under
    ``run_id``.
    """
    if batches_df.isEmpty():
        return
    if plays is None:
        warehouse.plays.prepare()
        plays = warehouse.plays.read_near(batches_df)
    with scratch_tables(warehouse.spark) as materialize:
        flagged_df = materialize(flag_known_plays(batches_df, plays))
        unmatched_df = flagged_df.filter("NOT has_play").drop("has_play")
        warehouse.quarantine(unmatched_df, PREDICTION_BATCHES.name, run_id)
        warehouse.predictions.upsert_latest(
            flagged_df.filter("has_play"), "scored_at", "batch_id"
        )


def write_scoring_results(
    validated_df: DataFrame, model: WinModel, output_dir: str, batch_id: int = 0
) -> None:
    """Write one batch of ``RESPONSES`` and ``REJECTIONS``, overwriting any previous attempt."""

    def write_partition(df: DataFrame, spec: TableSpec) -> None:
        path = f"{output_dir}/{spec.name}/batch={batch_id}"
        df.selectExpr(*spec.columns).write.parquet(path, mode="overwrite")

    feature_entries = ", ".join(
        f"'{name}', CAST({name} AS DOUBLE)" for name in FEATURES
    )
    with scratch_tables(validated_df.sparkSession) as materialize:
        validated_df = materialize(validated_df)
        scored_df = model.score_states(validated_df.filter("valid"))
        write_partition(
            scored_df.selectExpr("*", f"map({feature_entries}) AS features"), RESPONSES
        )
        write_partition(validated_df.filter("NOT valid"), REJECTIONS)


def read_scoring_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per processed request. Rejected requests have a null probability and model."""
    responses_df, rejections_df = (
        spark.read.schema(spec.schema).parquet(f"{output_dir}/{spec.name}")
        for spec in (RESPONSES, REJECTIONS)
    )
    request_cols = ["request_id", "received_at"]
    valid_df = responses_df.selectExpr(
        *request_cols, "true AS valid", "home_win_probability", "model_path"
    )
    invalid_df = rejections_df.selectExpr(*request_cols, "false AS valid")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def answer_requests(
    requests_df: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Validate and score requests. Invalid requests are rejected without raising an error."""
    spark = requests_df.sparkSession
    write_scoring_results(
        validate_requests(requests_df), WinModel.load(spark, model_path), output_dir
    )
    return read_scoring_results(spark, output_dir)
