"""Window functions and per-group joins that stay parallel under data skew.

``Window.partitionBy(group)`` sends a whole group to one task, as does a join on the group key.
``Slices`` range-partitions each oversized group by its sort order and uses (group, slice) as the
shuffle key instead. Windows then run within each slice and are combined with aggregates of the
other slices, taken from a summary with one row per slice. Slice boundaries come from a sample, but
they only affect how work is distributed: results are exact for any choice of boundaries.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from hoopline.functions import named_columns
from hoopline.functions.ordered import last_by
from hoopline.storage import checkpoint

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.hoopline.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Beyond this limit, slice size grows instead of slice count. This bounds the sample, the boundary
# list and the broadcast summary for any input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

# Broadcast the per-group table up to this many groups; above that, use a shuffle join.
_BROADCAST_GROUPS = 500_000
_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the configured limit on how many rows of one group a single task processes."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _window_sql(keys: Sequence[str], order: Sequence[str], frame: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)} {frame})"


def _positional_struct(expressions: Sequence[str]) -> Column:
    """Build a struct with positional field names, so structs of different columns are comparable."""
    fields = [
        f"{expression} AS f{index}"
        for index, expression in enumerate(expressions or ["0"])
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _build_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        _positional_struct(keys).alias("key"), _positional_struct(order).alias("rank")
    )


def _build_pushdown_filter(keys: Sequence[str], groups: Sequence[Row]) -> Column:
    """Build a filter matching at least ``groups``, column by column to allow predicate pushdown."""
    predicates = [F.lit(True)]
    for index, key in enumerate(keys):
        values = {group[index] for group in groups}
        in_values = F.col(key).isin(sorted(values - {None}))
        predicates.append(
            in_values | F.col(key).isNull() if None in values else in_values
        )
    return reduce(operator.and_, predicates)


class _SliceBoundaries:
    """Range boundaries of oversized groups, stored as a binary search tree of literals in the plan.

    Each tree level is one array and one projection. Unlike a loop in a higher-order function,
    this stays within whole-stage codegen.
    """

    def __init__(
        self, boundaries: Sequence[Row], sort_key_type: DataType, keys: Sequence[str]
    ) -> None:
        def get_sort_key(boundary: Row) -> tuple:
            return [(value is not None, value) for value in boundary.key], boundary.rank

        json_boundaries = [
            boundary.json for boundary in sorted(boundaries, key=get_sort_key)
        ]
        strides = [
            2**power for power in reversed(range(len(json_boundaries).bit_length()))
        ]
        levels = [
            ",".join(json_boundaries[stride - 1 :: 2 * stride]) for stride in strides
        ]
        self._levels = [
            F.from_json(F.lit(f"[{level}]"), ArrayType(sort_key_type))
            for level in levels
        ]
        self.count = len(json_boundaries)
        self.in_large_group = _build_pushdown_filter(
            keys, [boundary.key for boundary in boundaries]
        )

    def locate(
        self, rows: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the count of leading boundaries that satisfy ``predicate``; 0 outside large groups."""
        rows = rows.withColumns({name: F.lit(0), "_is_large": self.in_large_group})
        node, is_large = F.col(name), F.col("_is_large")
        for level in self._levels:
            branch = F.when(is_large & predicate(F.get(level, node)), 1).otherwise(0)
            rows = rows.withColumn(name, 2 * node + branch)
        return rows.drop("_is_large")


@dataclass(frozen=True)
class Slices:
    """A range partitioning by ``order`` within each group defined by ``keys``.

    ``keys`` are column names; if empty, all rows form one group. ``order`` lists SQL expressions
    sorted ascending; negate a numeric one to sort descending. Tied rows share a slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
        smallest: float = math.inf,
    ) -> Slices:
        """Sample ``rows`` and compute slice boundaries for groups too large for one task.

        This eagerly reads the key and order columns, so pass a table or a checkpoint. The result
        applies to any DataFrame derived from ``rows`` that still has those columns. Pass ``total``
        to skip the count if the row count, or a tight upper bound, is known. Groups are not split
        up to ``get_max_slice_rows`` rows, or up to ``smallest`` if that is lower.
        """
        smallest = min(smallest, get_max_slice_rows(rows.sparkSession))
        total = rows.count() if total is None else total
        if total <= smallest:
            return cls(keys, order)
        slice_size = max(smallest, total // MAX_SLICES)
        # Every step-th sampled row of a group becomes a boundary, so small groups get none.
        step = min(SAMPLES_PER_SLICE, slice_size)
        sample = rows.select(_build_sort_key(keys, order).alias("place")).sample(
            step / slice_size, seed=0
        )
        rank_expr = "row_number() OVER (PARTITION BY place.key ORDER BY place.rank)"
        boundaries = (
            sample.selectExpr(
                "place.key", "to_json(place) AS json", f"{rank_expr} AS rank"
            )
            .filter(f"rank % {step} = 0")
            .collect()
        )
        sort_key_type = sample.schema["place"].dataType
        return cls(
            keys,
            order,
            _SliceBoundaries(boundaries, sort_key_type, keys) if boundaries else None,
        )

    @property
    def count(self) -> int:
        """The number of zero-based slice IDs, or 1 if no group was split."""
        return 1 if self.cuts is None else self.cuts.count + 1

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``. Tagging first lets ``join`` and ``scan`` share a shuffle."""
        if SLICE_COLUMN in rows.columns:
            return rows
        if self.cuts is None:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        sort_key = _build_sort_key(self.keys, self.order)
        return self.cuts.locate(
            rows, SLICE_COLUMN, lambda boundary: boundary < sort_key
        )

    def computed_once(self, rows: DataFrame) -> DataFrame:
        """Checkpoint derived ``rows`` if any group is split, since ``scan`` then reads them twice."""
        return rows if self.cuts is None else checkpoint(rows)

    def join(
        self, rows: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a table with one row per group, replicating that row to each slice.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self.cuts is None:
            return rows.join(per_group, list(self.keys), how)
        group_key = _positional_struct(self.keys)
        slice_ranges = self.cuts.locate(
            per_group, "_first", lambda boundary: boundary["key"] < group_key
        )
        slice_ranges = self.cuts.locate(
            slice_ranges, "_last", lambda boundary: boundary["key"] <= group_key
        )
        explode_expr = f"explode(sequence(_first, _last)) AS {SLICE_COLUMN}"
        replicated = slice_ranges.selectExpr(*per_group.columns, explode_expr)
        joined = self.tag(rows).join(replicated, [*self.keys, SLICE_COLUMN], how)
        return joined if SLICE_COLUMN in rows.columns else joined.drop(SLICE_COLUMN)

    def scan(
        self,
        rows: DataFrame,
        *,
        position: str | None = None,
        running: Mapping[str, str] | None = None,
        overall: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add per-group window columns. Each mapping is from output column name to SQL expression.

        position: name of the column for the 1-based row number within the group.
        running: cumulative sums of non-null values, including the current row.
        overall: sums of non-null values over the whole group.
        previous: the last non-null value before the current row.
        """
        running = {**({position: "1L"} if position else {}), **(running or {})}
        scan_exprs = _ScanExpressions(running, overall or {}, previous or {})
        if self.cuts is None:
            return rows.selectExpr("*", *scan_exprs.windows(self.keys, self.order))

        tagged = self.tag(rows)
        slice_key = [*self.keys, SLICE_COLUMN]
        windowed = tagged.selectExpr("*", *scan_exprs.windows(slice_key, self.order))
        # A group with n boundaries has at most n + 1 slices, so this has at most 2 rows per boundary.
        slice_summary = (
            tagged.filter(self.cuts.in_large_group)
            .groupBy(*slice_key)
            .agg(*named_columns(**scan_exprs.summaries(self.order)))
            .select(
                _positional_struct(slice_key).alias("_slice_key"),
                F.expr(
                    f"count(*) {_window_sql(self.keys, [SLICE_COLUMN], _FRAME_ALL_ROWS)} AS _slices"
                ),
                F.struct(*map(F.expr, scan_exprs.carries(self.keys))).alias("_carried"),
            )
            .filter("_slices > 1")
        )
        joined = windowed.join(
            F.broadcast(slice_summary),
            _positional_struct(slice_key) == F.col("_slice_key"),
            "left",
        )
        return joined.select(
            *rows.columns, *named_columns(**scan_exprs.combined_with("_carried"))
        )


@dataclass(frozen=True)
class _ScanExpressions:
    """SQL expressions for the requested window columns: per slice, across slices and combined."""

    running: Mapping[str, str]
    overall: Mapping[str, str]
    previous: Mapping[str, str]

    def windows(self, keys: Sequence[str], order: Sequence[str]) -> list[str]:
        running_window = _window_sql(keys, order, _FRAME_THROUGH_CURRENT_ROW)
        full_window = _window_sql(keys, order, _FRAME_ALL_ROWS)
        preceding_window = _window_sql(keys, order, _FRAME_BEFORE_CURRENT_ROW)
        return [
            *(
                f"sum({value}) {running_window} AS {name}"
                for name, value in self.running.items()
            ),
            *(
                f"sum({value}) {full_window} AS {name}"
                for name, value in self.overall.items()
            ),
            *(
                f"last({value}, true) {preceding_window} AS {name}"
                for name, value in self.previous.items()
            ),
        ]

    def summaries(self, order: Sequence[str]) -> dict[str, str]:
        sums = {
            name: f"sum({value})"
            for name, value in {**self.running, **self.overall}.items()
        }
        last_values = {
            name: last_by(value, order, f"({value}) IS NOT NULL")
            for name, value in self.previous.items()
        }
        return {**sums, **last_values}

    def carries(self, keys: Sequence[str]) -> list[str]:
        full_window = _window_sql(keys, [SLICE_COLUMN], _FRAME_ALL_ROWS)
        preceding_window = _window_sql(keys, [SLICE_COLUMN], _FRAME_BEFORE_CURRENT_ROW)
        return [
            *(f"sum({name}) {preceding_window} AS {name}" for name in self.running),
            *(f"sum({name}) {full_window} AS {name}" for name in self.overall),
            *(
                f"last({name}, true) {preceding_window} AS {name}"
                for name in self.previous
            ),
        ]

    def combined_with(self, carry_column: str) -> dict[str, str]:
        return {
            **{
                name: f"{name} + coalesce({carry_column}.{name}, 0)"
                for name in self.running
            },
            **{
                name: f"coalesce({carry_column}.{name}, {name})"
                for name in self.overall
            },
            **{
                name: f"coalesce({name}, {carry_column}.{name})"
                for name in self.previous
            },
        }


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: str | Mapping[str, str],
) -> DataFrame:
    """Run ``Slices.scan`` on derived ``rows``, checkpointing them first to avoid recomputation."""
    rows = checkpoint(rows)
    return Slices.of(rows, keys, order).scan(rows, **columns)


def join_groups(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int | None,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join if the group ``count`` is known and small; otherwise use ``Slices.join``."""
    if count is not None and count <= _BROADCAST_GROUPS:
        return rows.join(F.broadcast(per_group), list(keys), how)
    return Slices.of(rows, keys, order).join(rows, per_group, how)


def add_trailing_mean(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    *,
    name: str,
    value: str,
    length: int,
) -> DataFrame:
    """Add the per-group moving average of ``value`` over each row and the preceding ``length - 1``.

    ``position`` must be a gapless row number within each group. Groups are partitioned into blocks
    by position, and each block's last rows are replicated to the next to complete its first windows.
    """
    block_size = max(get_max_slice_rows(rows.sparkSession), length)
    row_block = f"{position} DIV {block_size}"
    last_block = f"({position} + {length - 1}) DIV {block_size}"
    window = _window_sql([*keys, "_block"], [position], f"ROWS {length - 1} PRECEDING")
    return (
        rows.selectExpr("*", f"explode(sequence({row_block}, {last_block})) AS _block")
        .selectExpr("*", f"avg({value}) {window} AS {name}")
        .filter(f"_block = {row_block}")
        .drop("_block")
    )
