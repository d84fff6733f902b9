"""Streaming queries that monitor the prediction service and its models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions import named_columns
from hoopline.operators.features import labelled_plays
from hoopline.operators.metrics import compute_daily_accuracy
from hoopline.operators.requests import aggregate_hourly_traffic
from hoopline.schemas import PLAY_KEY, PLAYS, PREDICTIONS, TableSpec
from hoopline.session import run_concurrently
from hoopline.sources.keyed_table import KeyedTable
from hoopline.storage import scratch_tables
from hoopline.streaming.runner import StreamOptions
from hoopline.streaming.serving import deduplicate_and_validate_requests

# Predictions made more than this long after a play was loaded belong to a different scoring run.
MAX_SCORING_LAG = "24 HOURS"

HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    {
        "hour_start": "timestamp",
        "requests": "bigint",
        "rejected": "bigint",
        "late_game_requests": "bigint",
        "rejected_share": "double",
    },
    key=("hour_start",),
)

PLAY_LABELS = TableSpec(
    "play_labels",
    {"game_id": "string", "play_id": "string", "home_win": "int"},
    PLAYS.key,
)

DAILY_ACCURACY = TableSpec(
    "daily_accuracy",
    {
        "model_path": "string",
        "scored_day": "date",
        "samples": "bigint",
        "predicted_probability": "double",
        "observed_rate": "double",
        "brier_score": "double",
        "last_batch": "bigint",
    },
    key=("model_path", "scored_day"),
)

SEEN_LOADS = TableSpec(
    "seen_loads",
    {"game_id": "string", "play_id": "string", "updated_at": "timestamp"},
    key=(*PLAYS.key, "updated_at"),
)

SEEN_SCORES = TableSpec(
    "seen_scores", PREDICTIONS.columns, key=(*PREDICTIONS.key, "scored_at")
)

SCORING_LAGS = TableSpec(
    "scoring_lags",
    {
        "game_id": "string",
        "play_id": "string",
        "model_path": "string",
        "updated_at": "timestamp",
        "scored_at": "timestamp",
        "home_win_probability": "double",
        "lag_seconds": "double",
    },
    key=(*SEEN_SCORES.key, "updated_at"),
)


def track_hourly_traffic(
    requests: DataFrame,
    table: KeyedTable,
    options: StreamOptions,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert request counts into ``HOURLY_TRAFFIC``. Late requests count in their received hour."""
    return options.upsert_into(
        aggregate_hourly_traffic(
            deduplicate_and_validate_requests(requests, max_delay)
        ),
        table,
    )


def track_accuracy(
    predictions: DataFrame,
    plays: DataFrame,
    labels_table: KeyedTable,
    accuracy_table: KeyedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Update ``DAILY_ACCURACY`` by evaluating streaming predictions against static ``plays``.

    A stream-static join would relabel and shuffle all plays for every micro-batch. Instead, labels
    are materialized once in ``PLAY_LABELS``, and each batch reads only the files for its own games.
    Each daily row records the last batch id applied, which makes replays idempotent but also ties
    both tables to this stream's checkpoint folder.
    """
    labels_table.prepare()
    if labels_table.read().isEmpty():
        labels_table.upsert(labelled_plays(plays))
    accuracy_table.prepare()
    key_columns = list(DAILY_ACCURACY.key)
    total_samples = "samples + coalesce(old.samples, 0)"
    weighted_means = [
        f"(samples * {name} + coalesce(old.samples * old.{name}, 0)) / ({total_samples}) AS {name}"
        for name in ("predicted_probability", "observed_rate", "brier_score")
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        accuracy_table.upsert(
            compute_daily_accuracy(
                batch_df.join(labels_table.read_near(batch_df), PLAY_KEY)
            )
            .join(
                accuracy_table.read().selectExpr(*key_columns, "struct(*) AS old"),
                key_columns,
                "left",
            )
            .filter(f"old IS NULL OR old.last_batch < {batch_id}")
            .selectExpr(
                *key_columns,
                f"{total_samples} AS samples",
                *weighted_means,
                f"{batch_id} AS last_batch",
            )
        )

    return options.for_each_batch(predictions, merge_batch)


def _union_with_seen(
    new_df: DataFrame, seen_df: DataFrame, table: KeyedTable, flag_column: str
) -> DataFrame:
    """Union new and previously seen rows, deduplicated by table key and partitioned by play.

    Rows from ``new_df`` take precedence and have ``flag_column`` set to true.
    """
    key_columns = table.spec.key
    agg_exprs = {
        name: f"max_by({name}, {flag_column})"
        for name in new_df.columns
        if name not in key_columns
    }
    combined_df = new_df.withColumn(flag_column, F.lit(True)).unionByName(
        seen_df.withColumn(flag_column, F.lit(False))
    )
    return (
        combined_df.repartition(*PLAY_KEY)
        .groupBy(*key_columns)
        .agg(F.max(flag_column).alias(flag_column), *named_columns(**agg_exprs))
    )


def measure_scoring_lag(
    plays: DataFrame,
    predictions: DataFrame,
    loads_table: KeyedTable,
    scores_table: KeyedTable,
    lags_table: KeyedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Record in ``SCORING_LAGS`` the lag of each prediction made within a day of its play's load.

    Either side may arrive first, with no bound on the delay, so a stream-stream join would need
    unbounded state. Both sides are stored in ``SEEN_LOADS`` and ``SEEN_SCORES`` instead, where new
    rows only append files and each batch reads only the files for its own games. Matches are
    upserted, so finding one again does not create a duplicate.
    """
    for table in (loads_table, scores_table, lags_table):
        table.prepare()
    within_max_lag = (
        f"scored_at BETWEEN updated_at AND updated_at + INTERVAL {MAX_SCORING_LAG}"
    )
    lag_expr = "(unix_micros(scored_at) - unix_micros(updated_at)) / 1e6 AS lag_seconds"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_tables(lags_table.spark) as materialize:
            # Range-partition by key so both sides can be written without another shuffle.
            partitioned_df = batch_df.repartitionByRange(*PLAY_KEY)
            batch_df = materialize(
                partitioned_df.dropDuplicates(list(SCORING_LAGS.key))
            )
            new_loads = batch_df.select(*SEEN_LOADS.columns).dropna()
            new_scores = batch_df.select(*SEEN_SCORES.columns).dropna()
            joined_df = _union_with_seen(
                new_loads, loads_table.read_near(new_scores), loads_table, "new_load"
            ).join(
                _union_with_seen(
                    new_scores,
                    scores_table.read_near(new_loads),
                    scores_table,
                    "new_score",
                ),
                PLAY_KEY,
            )
            new_matches = joined_df.filter(
                f"(new_load OR new_score) AND {within_max_lag}"
            )
            lags_table.upsert(new_matches.selectExpr("*", lag_expr))
            run_concurrently(
                lags_table.spark,
                lambda: loads_table.upsert(new_loads),
                lambda: scores_table.upsert(new_scores),
            )

    events_df = plays.select(*SEEN_LOADS.columns).unionByName(
        predictions, allowMissingColumns=True
    )
    return options.for_each_batch(events_df, process_batch)
