"""Validation and traffic statistics for game states sent to the prediction service.

The functions up to ``aggregate_hourly_traffic`` support both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import dates, named_columns
from hoopline.functions.basketball import IS_LATE
from hoopline.operators.features import FEATURES, with_state_features
from hoopline.schemas import PLAY_KEY

# Value ranges the service accepts. Nulls are invalid, and there is no cross-field validation.
FIELD_BOUNDS = {
    "period": "BETWEEN 1 AND 8",
    "seconds_remaining": "BETWEEN 0 AND 2880",
    "home_score": ">= 0",
    "away_score": ">= 0",
}
STATE_COLUMNS = (*FIELD_BOUNDS, "scoring_play")

_IN_BOUNDS = " AND ".join(f"{field} {bound}" for field, bound in FIELD_BOUNDS.items())
# 2^14 registers keep the standard error of a distinct count below 1%.
_HLL_LG_CONFIG_K = 14


def validate_states(states: DataFrame) -> DataFrame:
    """Add ``valid`` and ``violations`` (invalid field names); default a null ``scoring_play`` to false."""
    violation_exprs = ", ".join(
        f"IF({field} {bound}, NULL, '{field}')" for field, bound in FIELD_BOUNDS.items()
    )
    return states.selectExpr(
        "* EXCEPT (scoring_play)",
        "coalesce(scoring_play, false) AS scoring_play",
        f"coalesce({_IN_BOUNDS}, false) AS valid",
        f"array_compact(array({violation_exprs})) AS violations",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and apply ``validate_states``."""
    return validate_states(requests.dropDuplicates(["request_id"]))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, deduplicated by ``request_id``."""
    return validate_requests(requests.filter(_IN_BOUNDS)).drop("valid", "violations")


def build_request_features(requests: DataFrame) -> DataFrame:
    """Build the model features for each valid request."""
    return with_state_features(filter_valid_requests(requests)).selectExpr(
        "request_id", *FEATURES
    )


def aggregate_hourly_traffic(validated_requests: DataFrame) -> DataFrame:
    """Count total, rejected and valid late-game requests per UTC hour."""
    return validated_requests.groupBy(
        *named_columns(hour_start=dates.utc_hour("received_at"))
    ).agg(
        *named_columns(
            requests="count(*)",
            rejected="count_if(NOT valid)",
            late_game_requests=f"count_if(valid AND {IS_LATE})",
            rejected_share="count_if(NOT valid) / count(*)",
        )
    )


def estimate_distinct_states_by_day(requests: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct valid states, for sizing a response cache.

    Each day is aggregated into one HyperLogLog sketch, so the running union reads one row per day.
    """
    state_key = f"concat_ws(',', {', '.join(f'CAST({field} AS STRING)' for field in STATE_COLUMNS)})"
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (ORDER BY request_day ROWS UNBOUNDED PRECEDING)"
    )
    return (
        filter_valid_requests(requests)
        .groupBy(*named_columns(request_day=dates.utc_day("received_at")))
        .agg(
            *named_columns(
                requests="count(*)",
                sketch=f"hll_sketch_agg({state_key}, {_HLL_LG_CONFIG_K})",
            )
        )
        .selectExpr(
            "request_day",
            "requests",
            "hll_sketch_estimate(sketch) AS distinct_states",
            f"hll_sketch_estimate({cumulative_sketch}) AS distinct_states_so_far",
        )
    )


def find_frequent_states(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the states that make up at least ``min_share`` of valid requests, with exact counts."""
    counts = (
        filter_valid_requests(requests)
        .groupBy(*STATE_COLUMNS)
        .agg(*named_columns(requests="count(*)"))
    )
    return counts.filter(
        F.col("requests") / counts.agg(F.sum("requests")).scalar() >= min_share
    )


def generate_what_if_states(plays: DataFrame, max_points: int = 3) -> DataFrame:
    """Generate variants of each late-game play's state with up to ``max_points`` added to either team.

    Positive ``extra_points`` go to the home team and negative ones to the away team.
    """
    extra_points = f"explode(sequence(-{max_points:d}, {max_points:d})) AS extra_points"
    return (
        plays.filter(f"{_IN_BOUNDS} AND {IS_LATE}")
        .selectExpr(*PLAY_KEY, *STATE_COLUMNS, extra_points)
        .selectExpr(
            "* EXCEPT (home_score, away_score)",
            "CAST(home_score AS BIGINT) + greatest(extra_points, 0) AS home_score",
            "CAST(away_score AS BIGINT) + greatest(-extra_points, 0) AS away_score",
        )
    )
