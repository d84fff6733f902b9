"""Monotonic calibration of predicted probabilities using isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent probabilities into blocks until the
observed win rates are increasing. The result does not depend on the pooling order (Best and
Chakravarti, 1990), so probability ranges are pooled in parallel, and the few remaining blocks are
then pooled across adjacent ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.operators.skew import SLICE_COLUMN, Slices
from hoopline.storage import checkpoint

_POINT_KEY = ["model_path", "home_win_probability"]
_RANGES_PER_MERGE = 32
# Blocks have distinct rates, so n samples yield at most about n ** (2 / 3) blocks, and typically
# n ** (1 / 3). A task raises MemoryError if it exceeds this limit.
MAX_BLOCKS = 5_000_000


def _make_pava_udf() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the UDF as a closure so it is pickled by value and executors don't need the package."""
    max_blocks = MAX_BLOCKS

    def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
        range_ids = (
            blocks.groupby(["model_path", SLICE_COLUMN], sort=False).ngroup().to_numpy()
        )
        samples = blocks["samples"].to_numpy()
        wins = blocks["home_wins"].to_numpy()
        first_row_indices = np.arange(len(blocks))
        while True:
            is_boundary = (np.diff(range_ids[first_row_indices]) != 0) | (
                np.diff(wins / samples) > 0
            )
            if is_boundary.all():
                return blocks.iloc[first_row_indices].assign(
                    samples=samples, home_wins=wins
                )
            starts = np.flatnonzero(np.r_[True, is_boundary])
            first_row_indices = first_row_indices[starts]
            samples = np.add.reduceat(samples, starts)
            wins = np.add.reduceat(wins, starts)

    def pool_sorted_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooled = None
        for batch in batches:
            pooled = pool_violators(pd.concat([pooled, batch], ignore_index=True))
            if len(pooled) > max_blocks:
                raise MemoryError(
                    f"Pooling left more than {max_blocks} blocks in one task"
                )
        if pooled is not None:
            yield pooled

    return pool_sorted_batches


def _pool_adjacent_violators_by_range(blocks: DataFrame) -> DataFrame:
    """Run PAVA per model and range. A task holds only one batch and its pooled blocks in memory."""
    return (
        blocks.repartition("model_path", SLICE_COLUMN)
        .sortWithinPartitions("model_path", SLICE_COLUMN, "home_win_probability")
        .mapInPandas(_make_pava_udf(), blocks.schema)
    )


def fit_isotonic_calibration(samples: DataFrame) -> DataFrame:
    """Return the non-decreasing least-squares fit for each model and distinct probability."""
    points = checkpoint(
        samples.groupBy(*_POINT_KEY).agg(
            *named_columns(samples="count(*)", home_wins="count_if(home_win = 1)")
        )
    )
    slices = Slices.of(points, ["model_path"], ["home_win_probability"])
    blocks = _pool_adjacent_violators_by_range(slices.tag(points))
    num_ranges = slices.count
    while num_ranges > 1:
        merged_range_id = (
            f"CAST({SLICE_COLUMN} DIV {_RANGES_PER_MERGE} AS INT) AS {SLICE_COLUMN}"
        )
        blocks = _pool_adjacent_violators_by_range(
            blocks.selectExpr(f"* EXCEPT ({SLICE_COLUMN})", merged_range_id)
        )
        num_ranges = (num_ranges - 1) // _RANGES_PER_MERGE + 1

    block_starts = checkpoint(
        blocks.selectExpr(*_POINT_KEY, "home_wins / samples AS rate")
    )
    forward_filled = slices.scan(
        points.join(block_starts, _POINT_KEY, "left"), previous={"open_rate": "rate"}
    )
    return forward_filled.selectExpr(
        *points.columns, "coalesce(rate, open_rate) AS calibrated_probability"
    )
