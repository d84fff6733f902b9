"""Evaluation metrics for predicted win probabilities.

``samples`` have a ``home_win_probability`` and a 0/1 label ``home_win``. Every metric is computed
per group of ``keys``, usually the model path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions import dates, named_columns, probability
from hoopline.functions.basketball import PHASE
from hoopline.operators.features import labelled_predictions
from hoopline.operators.skew import scan_in_order
from hoopline.schemas import PLAY_KEY

CALIBRATION_BINS = 10

_SQUARED_ERROR = probability.squared_error("home_win_probability", "home_win")
_ACCURACY_AGGREGATES = {
    "samples": "count(*)",
    "predicted_probability": "avg(home_win_probability)",
    "observed_rate": "avg(home_win)",
    "brier_score": f"avg({_SQUARED_ERROR})",
}
_LABEL_COUNTS = {
    "positives": "count_if(home_win = 1)",
    "negatives": "count_if(home_win = 0)",
}
# Rank-sum formula for ROC AUC (Hanley and McNeil, 1982), over one row per probability. The pair
# count is a double because it overflows 64 bits long before the sample count does.
_ROC_AUC_AGGREGATES = {
    "positives": "sum(positives)",
    "negatives": "sum(negatives)",
    "roc_auc": """try_divide(
        sum(positives * (negatives_so_far - negatives / 2)),
        CAST(sum(positives) AS DOUBLE) * sum(negatives))""",
}
# Probabilities in the same histogram bucket differ by less than 0.001.
_ROC_AUC_BUCKETS = 1024
_HISTOGRAM_TYPE = "array<struct<step: int, positives: bigint, negatives: bigint>>"


def aggregate_bin_totals(
    samples: DataFrame, keys: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Pre-aggregate the totals per group and bin needed for the calibration and error metrics."""
    bin_index = probability.bin_index("home_win_probability", bins)
    return (
        samples.groupBy(*keys, *named_columns(bin_index=bin_index))
        .agg(
            *named_columns(
                samples="count(*)",
                expected_wins="sum(home_win_probability)",
                home_wins="sum(home_win)",
                squared_error=f"sum({_SQUARED_ERROR})",
                log_error=f"sum({probability.log_loss('home_win_probability', 'home_win')})",
            )
        )
        .selectExpr("*", f"{probability.bin_label('bin_index', bins)} AS bin")
    )


def _sum_by_bin(bin_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_columns = [
        "samples",
        "expected_wins",
        "home_wins",
        "squared_error",
        "log_error",
    ]
    return bin_totals.groupBy(*keys, "bin_index", "bin").agg(
        *named_columns(**{name: f"sum({name})" for name in sum_columns})
    )


def compute_calibration_bins(bin_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean prediction, observed rate and calibration error of each non-empty bin."""
    return _sum_by_bin(bin_totals, keys).selectExpr(
        *keys,
        "bin_index",
        "bin",
        "samples",
        "expected_wins / samples AS predicted_probability",
        "home_wins / samples AS observed_rate",
        "abs(expected_wins - home_wins) / samples AS calibration_error",
    )


def compute_error_metrics(bin_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Brier score, log loss and calibration accuracy (1 - expected calibration error)."""
    return (
        _sum_by_bin(bin_totals, keys)
        .groupBy(*keys)
        .agg(
            *named_columns(
                samples="sum(samples)",
                brier_score="sum(squared_error) / sum(samples)",
                log_loss="sum(log_error) / sum(samples)",
                calibration_accuracy="1 - sum(abs(expected_wins - home_wins)) / sum(samples)",
            )
        )
    )


def roc_auc(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half; null if either class is absent."""
    label_counts = samples.groupBy(*keys, "home_win_probability").agg(
        *named_columns(**_LABEL_COUNTS)
    )
    ranked = scan_in_order(
        label_counts,
        keys,
        ["home_win_probability"],
        running={"negatives_so_far": "negatives"},
    )
    return ranked.groupBy(*keys).agg(*named_columns(**_ROC_AUC_AGGREGATES))


def compute_running_roc_auc(samples: DataFrame) -> DataFrame:
    """Compute each model's cumulative ROC AUC as of each scoring day.

    Probabilities are aggregated into daily histograms. One window runs over days and the other over
    buckets, so neither grows with the sample count. Pairs in the same bucket count as ties.
    """
    day_keys = ["model_path", "scored_day"]
    bucket = f"CAST(home_win_probability * {_ROC_AUC_BUCKETS} AS INT)"
    # Zero-fill every bucket for every day so that earlier days' counts carry forward.
    empty_histogram = (
        f"transform(sequence(0, {_ROC_AUC_BUCKETS}), step -> (step, 0L, 0L))"
    )
    histograms = (
        samples.groupBy(
            "model_path",
            *named_columns(scored_day=dates.utc_day("scored_at"), step=bucket),
        )
        .agg(*named_columns(**_LABEL_COUNTS))
        .groupBy(*day_keys)
        .agg(*named_columns(steps="collect_list((step, positives, negatives))"))
        .selectExpr(
            *day_keys,
            f"inline(concat(steps, CAST({empty_histogram} AS {_HISTOGRAM_TYPE})))",
        )
        .groupBy(*day_keys, "step")
        .agg(*named_columns(positives="sum(positives)", negatives="sum(negatives)"))
    )
    day_window = "OVER (PARTITION BY model_path, step ORDER BY scored_day)"
    bucket_window = "OVER (PARTITION BY model_path, scored_day ORDER BY step)"
    return (
        histograms.selectExpr(
            *day_keys,
            "step",
            f"sum(positives) {day_window} AS positives",
            f"sum(negatives) {day_window} AS negatives",
        )
        .filter("positives + negatives > 0")
        .selectExpr("*", f"sum(negatives) {bucket_window} AS negatives_so_far")
        .groupBy(*day_keys)
        .agg(*named_columns(**_ROC_AUC_AGGREGATES))
    )


def compute_daily_accuracy(samples: DataFrame) -> DataFrame:
    """Compute each model's bias and Brier score per scoring day."""
    by_day = samples.groupBy(
        "model_path", *named_columns(scored_day=dates.utc_day("scored_at"))
    )
    return by_day.agg(*named_columns(**_ACCURACY_AGGREGATES))


def compute_error_slices(
    games: DataFrame, plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute each stored model's bias and Brier score by period, by game phase and by month."""
    game_months = games.selectExpr(
        "game_id", f"{dates.format_month_key('game_date')} AS month"
    )
    unpivot_expr = f"""stack(3,
        'period', coalesce(CAST(period AS STRING), 'unknown'),
        'phase', {PHASE},
        'month', coalesce(month, 'unknown')) AS (dimension, slice)"""
    return (
        labelled_predictions(plays, predictions, game_months)
        .selectExpr("model_path", "home_win_probability", "home_win", unpivot_expr)
        .groupBy("model_path", "dimension", "slice")
        .agg(*named_columns(**_ACCURACY_AGGREGATES))
    )


def compare_models(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each pair of stored models on the plays that both scored.

    The self-join uses the play key, and each model has at most one row per play, so the fan-out
    depends on the number of models rather than the size of a game.
    """
    left = predictions.selectExpr(
        *PLAY_KEY, "model_path AS model_a", "home_win_probability AS a"
    )
    right = predictions.selectExpr(
        *PLAY_KEY, "model_path AS model_b", "home_win_probability AS b"
    )
    paired = left.join(right, PLAY_KEY).filter("model_a < model_b")
    return (
        labelled_predictions(plays, paired)
        .groupBy("model_a", "model_b")
        .agg(
            *named_columns(
                plays="count(*)",
                games="count(DISTINCT game_id)",
                brier_a=f"avg({probability.squared_error('a', 'home_win')})",
                brier_b=f"avg({probability.squared_error('b', 'home_win')})",
                mean_abs_difference="avg(abs(a - b))",
                opposite_calls="count_if((a > 0.5) != (b > 0.5))",
            )
        )
    )
