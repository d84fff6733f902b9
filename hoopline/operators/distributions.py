"""Feature distributions, and feature drift between training and serving data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.operators.features import FEATURES
from hoopline.operators.skew import scan_in_order
from hoopline.session import create_local_df

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Round before comparing, since floating-point error can make equal ratios differ slightly.
_DRIFT_DECIMALS = 9


def _unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value``, one row per row and feature."""
    return df.unpivot(list(id_columns), list(FEATURES), "feature", "value")


def feature_quantiles(training_df: DataFrame) -> DataFrame:
    """Return the exact min, max and mean and five approximate quantiles per feature and label."""
    percentages = f"array({', '.join(map(str, _QUANTILES.values()))})"

    def build_profile_sql(feature: str) -> str:
        value = f"CAST({feature} AS DOUBLE)"
        return f"""struct(
            min({value}) AS min_value, max({value}) AS max_value, avg({value}) AS mean_value,
            percentile_approx({value}, {percentages}, {_QUANTILE_ACCURACY}) AS quantiles)"""

    profiles = training_df.groupBy("home_win").agg(
        *named_columns(
            samples="count(*)",
            **{feature: build_profile_sql(feature) for feature in FEATURES},
        )
    )
    return _unpivot_features(profiles, "home_win", "samples").selectExpr(
        "feature",
        "home_win",
        "samples",
        "value.min_value",
        "value.max_value",
        "value.mean_value",
        *(
            f"value.quantiles[{index}] AS {name}"
            for index, name in enumerate(_QUANTILES)
        ),
    )


def feature_drift(training_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure each feature's drift between the training data and the prediction requests.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, and ``outside_share`` is the fraction
    of requests outside the range seen in training. Both are null if either input is empty.
    """
    combined = training_df.selectExpr(*FEATURES, "true AS trained").unionByName(
        requests.selectExpr(*FEATURES, "false AS trained")
    )
    value_counts = (
        _unpivot_features(combined, "trained")
        .groupBy("feature", "value")
        .agg(*named_columns(train="count_if(trained)", request="count_if(NOT trained)"))
    )
    histogram = value_counts.groupBy(
        "feature", *named_columns(level=f"round(value, {_DRIFT_DECIMALS})")
    ).agg(
        *named_columns(
            train="sum(train)",
            request="sum(request)",
            train_sum="sum(train * value)",
            request_sum="sum(request * value)",
        )
    )
    cumulative = scan_in_order(
        histogram,
        ["feature"],
        ["level"],
        running={"train_so_far": "train", "request_so_far": "request"},
        overall={"train_total": "train", "request_total": "request"},
    )
    cdf_diff = "abs(try_divide(train_so_far, train_total) - try_divide(request_so_far, request_total))"
    out_of_range = "IF(train = 0 AND train_so_far IN (0, train_total), request, 0)"
    drift = cumulative.groupBy("feature").agg(
        *named_columns(
            train_rows="sum(train)",
            request_rows="sum(request)",
            train_mean="try_divide(sum(train_sum), sum(train))",
            request_mean="try_divide(sum(request_sum), sum(request))",
            ks_distance=f"max({cdf_diff})",
            outside_share=f"IF(sum(train) > 0, try_divide(sum({out_of_range}), sum(request)), NULL)",
        )
    )
    feature_names = create_local_df(
        training_df.sparkSession, zip(FEATURES), {"feature": "string"}
    )
    return feature_names.join(drift, "feature", "left").fillna(
        0, ["train_rows", "request_rows"]
    )
