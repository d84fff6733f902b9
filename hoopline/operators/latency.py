"""Throughput and latency metrics for the prediction service, computed from its call log.

Latency statistics include only successful calls. The exact percentile ``q`` of ``n`` sorted values
is the value at zero-based index ``(n - 1) * q``, rounded half to even, without interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions import dates, named_columns
from hoopline.operators.skew import scan_in_order

PERCENTILES = (50, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_APPROX_PERCENTILE_ACCURACY = 10_000


def _build_cumulative_histogram(
    calls: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per group and distinct ``latency``, with cumulative and total sample counts.

    Failed or untimed calls fall in the null latency bucket, which adds no samples but keeps their
    group in the output.
    """
    grouped = calls.selectExpr("*", "IF(ok, latency_ms, NULL) AS latency").groupBy(
        *keys, "latency"
    )
    return scan_in_order(
        grouped.agg(*named_columns(samples="count(latency)", **aggregates)),
        keys,
        ["latency"],
        running={"samples_so_far": "samples"},
        overall={"group_samples": "samples"},
    )


def _exact_percentile_sql(percent: int) -> str:
    index = f"rint((group_samples - 1) * {percent / 100!r}D)"
    return f"coalesce(min(latency) FILTER (WHERE samples_so_far > {index}), 0)"


def summarize_load_tests(calls: DataFrame) -> DataFrame:
    """Return call counts, successes per second and exact latencies per load test and endpoint."""
    keys = ["bench_id", "endpoint"]
    # Use a decimal, since a double loses sub-microsecond precision at epoch timestamp magnitudes.
    duration_micros = "try_cast(coalesce(latency_ms, 0) * 1000 AS DECIMAL(30, 9))"
    histogram = _build_cumulative_histogram(
        calls,
        keys,
        requests="count(*)",
        successes="count_if(ok)",
        first_start="min(unix_micros(started_at))",
        last_end=f"max(unix_micros(started_at) + {duration_micros})",
    )
    elapsed_seconds = "CAST(max(last_end) - min(first_start) AS DOUBLE) / 1e6"
    return histogram.groupBy(*keys).agg(
        *named_columns(
            requests="sum(requests)",
            successful="sum(successes)",
            failures="sum(requests - successes)",
            throughput_rps=f"coalesce(try_divide(sum(successes), {elapsed_seconds}), 0)",
            mean_ms="coalesce(try_divide(sum(latency * samples), sum(samples)), 0)",
            **{
                f"p{percent}_ms": _exact_percentile_sql(percent)
                for percent in PERCENTILES
            },
            max_ms="coalesce(max(latency), 0)",
        )
    )


def compute_endpoint_percentiles(
    calls: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the exact latency per endpoint and percentile, or 0 if there are no samples."""
    map_entries = ", ".join(
        f"{percent:d}, {_exact_percentile_sql(percent)}" for percent in percentiles
    )
    return (
        _build_cumulative_histogram(calls, ["endpoint"])
        .groupBy("endpoint")
        .agg(*named_columns(samples="sum(samples)", latencies=f"map({map_entries})"))
        .selectExpr(
            "endpoint", "samples", "explode(latencies) AS (percentile, latency_ms)"
        )
        .selectExpr("endpoint", "percentile", "samples", "latency_ms")
    )


def estimate_daily_latency(calls: DataFrame) -> DataFrame:
    """Estimate percentiles per endpoint and day, using mergeable sketches to avoid a sort."""
    percentages = f"array({', '.join(str(percent / 100) for percent in PERCENTILES)})"
    estimates = (
        f"percentile_approx(latency_ms, {percentages}, {_APPROX_PERCENTILE_ACCURACY})"
    )
    return (
        calls.filter("ok AND latency_ms IS NOT NULL")
        .groupBy("endpoint", *named_columns(call_day=dates.utc_day("started_at")))
        .agg(*named_columns(samples="count(*)", estimates=estimates))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{percent}_ms"
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )
