"""Game state computed from play-range summaries that can be updated incrementally.

A *range* is a row holding up to ``max_size`` consecutive plays of one game and their summary. It is
keyed by its start position in the play order and covers every play up to the next range. A range
that exceeds ``max_size`` is split, so ranges stay small regardless of how plays are numbered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hoopline.functions import basketball, named_columns
from hoopline.functions.basketball import PLAY_ORDER
from hoopline.functions.numbers import safe_abs
from hoopline.operators.skew import Slices, scan_in_order
from hoopline.schemas import PLAY_KEY, PLAYS, TableSpec, to_ddl

# Play columns stored in a range. The ordering columns come first so the structs sort in play order.
RANGE_PLAY_COLUMNS = (
    *PLAY_ORDER,
    "period",
    "clock_display",
    "home_score",
    "away_score",
    "score_margin",
)
_PLAY_STRUCT_TYPE = (
    f"struct<{to_ddl({name: PLAYS.columns[name] for name in RANGE_PLAY_COLUMNS})}>"
)

RANGE_KEY = ["game_id", "from_sequence_number", "from_play_id"]
PLAY_RANGES = TableSpec(
    "play_ranges",
    {
        "game_id": "string",
        "from_sequence_number": "bigint",
        "from_play_id": "string",
        "plays": f"array<{_PLAY_STRUCT_TYPE}>",
        "total_plays": "bigint",
        "last_play": _PLAY_STRUCT_TYPE,
        "first_lead": "int",
        "last_lead": "int",
        "lowest_lead": "int",
        "highest_lead": "int",
        "lead_changes": "bigint",
    },
    key=tuple(RANGE_KEY),
)

# Lower bound of a game's first range; sorts before every valid sequence number.
_MIN_SEQUENCE_SENTINEL = -(2**32)


def find_multi_range_games(ranges: DataFrame) -> DataFrame:
    """Return the ids of games that have more than one range."""
    return (
        ranges.filter(f"from_sequence_number > {_MIN_SEQUENCE_SENTINEL}")
        .select("game_id")
        .distinct()
    )


def assign_first_range(plays: DataFrame) -> DataFrame:
    """Assign plays to their game's first range: a sort-free ``locate`` for single-range games."""
    return plays.selectExpr(
        "*", f"{_MIN_SEQUENCE_SENTINEL} AS from_sequence_number", "'' AS from_play_id"
    )


def locate(plays: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``RANGE_KEY`` of the range that covers each play's position in the play order."""
    range_starts = ranges.selectExpr(
        "game_id",
        "CAST(from_sequence_number AS INT) AS sequence_number",
        "from_play_id AS play_id",
        "struct(from_sequence_number, from_play_id) AS start",
    ).filter(f"start.from_sequence_number > {_MIN_SEQUENCE_SENTINEL}")
    combined = plays.unionByName(range_starts, allowMissingColumns=True)
    return (
        scan_in_order(
            combined,
            ["game_id"],
            [*PLAY_ORDER, "start IS NULL"],
            previous={"own": "start"},
        )
        .filter("start IS NULL")
        .selectExpr(
            *plays.columns,
            f"coalesce(own.from_sequence_number, {_MIN_SEQUENCE_SENTINEL}) AS from_sequence_number",
            "coalesce(own.from_play_id, '') AS from_play_id",
        )
    )


def update_ranges(
    ranges: DataFrame,
    updates: DataFrame,
    max_size: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the plays in ``updates`` by their ``RANGE_KEY`` and return the affected ranges.

    A row with ``has_left`` set is a tombstone for a moved play's old position. Row numbers are only
    computed for ranges that exceed ``max_size``. ``store`` materializes reused intermediate results.
    """
    unchanged_plays = store(
        ranges.join(updates.select(*RANGE_KEY).distinct(), RANGE_KEY, "left_semi")
        .selectExpr(*RANGE_KEY, "inline(plays)", "false AS has_left")
        .join(updates, PLAY_KEY, "left_anti")
    )
    merged = updates.unionByName(unchanged_plays)
    range_sizes = merged.groupBy(*RANGE_KEY).agg(*named_columns(total="count(*)"))
    oversized_ranges = store(range_sizes.filter(f"total > {max_size}"))
    assigned = merged.selectExpr("*", "0L AS part")
    (split_row_count,) = oversized_ranges.selectExpr("sum(total)").first()
    if split_row_count:
        to_split = store(merged.join(oversized_ranges, RANGE_KEY))
        numbered = Slices.of(to_split, RANGE_KEY, PLAY_ORDER, split_row_count).scan(
            to_split, position="number"
        )
        part_expr = f"(number - 1) DIV ceil(total / ceil(total / {max_size})) AS part"
        assigned = assigned.join(oversized_ranges, RANGE_KEY, "left_anti")
        assigned = assigned.unionByName(numbered.selectExpr(*merged.columns, part_expr))
    play_struct = f"struct({', '.join(RANGE_PLAY_COLUMNS)})"
    # Partial aggregation does not shrink collect_list, so repartition first and build each list once.
    parts = (
        assigned.repartition(*RANGE_KEY, "part")
        .groupBy(*RANGE_KEY, "part")
        .agg(
            *named_columns(
                first=f"min(IF(part > 0, struct({', '.join(PLAY_ORDER)}), NULL))",
                plays=f"collect_list(IF(has_left, NULL, {play_struct}))",
            )
        )
    )
    return _add_range_summaries(
        parts.selectExpr(
            "game_id",
            "IF(part = 0, from_sequence_number, first.sequence_number) AS from_sequence_number",
            "IF(part = 0, from_play_id, first.play_id) AS from_play_id",
            "sort_array(plays) AS plays",
        )
    )


def _add_range_summaries(ranges: DataFrame) -> DataFrame:
    plays_with_score = "filter(plays, play -> play.home_score IS NOT NULL AND play.away_score IS NOT NULL)"
    is_lead_change = basketball.lead_changed("get(leads, index - 1)", "lead")
    return (
        ranges.selectExpr("*", f"{plays_with_score} AS scored")
        .selectExpr("*", "array_compact(scored.score_margin) AS leads")
        .select(
            *ranges.columns,
            *named_columns(
                total_plays="size(plays)",
                last_play="try_element_at(scored, -1)",
                first_lead="try_element_at(leads, 1)",
                last_lead="try_element_at(leads, -1)",
                lowest_lead="array_min(leads)",
                highest_lead="array_max(leads)",
                lead_changes=f"size(filter(leads, (lead, index) -> {is_lead_change}))",
            ),
        )
    )


def compute_game_states(ranges: DataFrame) -> DataFrame:
    """Compute each game's last play with a score and its lead statistics, given all its ranges."""
    summaries = ranges.drop("plays")
    slices = Slices.of(summaries, ["game_id"], RANGE_KEY[1:])
    is_boundary_lead_change = basketball.lead_changed("lead_before", "first_lead")
    return (
        slices.scan(summaries, previous={"lead_before": "last_lead"})
        .groupBy("game_id")
        .agg(
            *named_columns(
                total_plays="sum(total_plays)",
                last_play="max(last_play)",
                lead_changes=f"sum(lead_changes) + count_if({is_boundary_lead_change})",
                largest_home_lead="max(highest_lead)",
                largest_away_lead=safe_abs("min(lowest_lead)"),
            )
        )
        .selectExpr("*", "last_play.*", "last_play.play_id AS last_play_id")
    )
