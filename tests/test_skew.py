"""Check that sliced windows and joins match unsliced results and split skewed keys."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from hoopline.operators import skew
from hoopline.operators.skew import SLICE_COLUMN, Slices, add_trailing_mean
from hoopline.session import create_local_df
from tests.support import collect_by_key, collect_dicts

COLUMNS = {"id": "int", "team": "string", "rank": "string", "value": "int"}
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["big", "big", "big", "it's", "é", None]),
        st.sampled_from([None, "", "9", "10", '"', "ｚ", "🏀"]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=40,
    max_size=80,
)


def compute_expected_scan(rows, group_by_team):
    groups, expected = defaultdict(list), {}
    for row in sorted(
        rows, key=lambda row: (row[2] is not None, row[2] or "", -row[0])
    ):
        groups[row[1] if group_by_team else None].append(row)
    for group_rows in groups.values():
        total = sum(row[3] or 0 for row in group_rows)
        running_sum = 0
        previous_value = None
        for position, (row_id, _, _, value) in enumerate(group_rows, start=1):
            running_sum += value or 0
            expected[row_id] = (position, running_sum, total, previous_value)
            previous_value = previous_value if value is None else value
    return expected


@pytest.mark.parametrize("keys", [["team"], []])
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(drawn=ROWS_STRATEGY)
@example(drawn=[])
def test_scan_matches_reference_implementation(spark, tiny_slices, keys, drawn):
    rows = [(index, *row) for index, row in enumerate(drawn)]
    df = create_local_df(spark, rows, COLUMNS)
    result_df = Slices.of(df, keys, ["rank", "-id"]).scan(
        df,
        position="position",
        running={"so_far": "coalesce(value, 0)"},
        overall={"total": "coalesce(value, 0)"},
        previous={"before": "value"},
    )
    actual = {
        row["id"]: tuple(row.values())[len(COLUMNS) :]
        for row in collect_dicts(result_df)
    }
    assert actual == compute_expected_scan(rows, bool(keys))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 90 rows, a third of which have key 0."""
    return spark.range(90).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")


def test_slices_can_be_reused_on_filtered_df(lopsided, tiny_slices):
    slices = Slices.of(lopsided, ["key"], ["id"])
    filtered_df = lopsided.filter("id IN (0, 45, 87)")
    actual = collect_by_key(
        slices.scan(filtered_df, position="n", previous={"before": "id"}), "id"
    )
    assert [(row["n"], row["before"]) for _, row in sorted(actual.items())] == [
        (1, None),
        (2, 0),
        (3, 45),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sliced_join_matches_regular_join(spark, lopsided, tiny_slices, how):
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "id * 10 AS label")
    joined_df = Slices.of(lopsided, ["key"], ["id"]).join(lopsided, lookup_df, how)
    assert collect_by_key(joined_df, "id") == collect_by_key(
        lopsided.join(lookup_df, "key", how), "id"
    )


def test_skewed_key_is_split_into_bounded_number_of_slices(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SLICES", 60)
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 50) AS key", "1 AS loop"
    )
    slices = Slices.of(df, ["key"], ["loop", "id"])
    slice_sizes_df = slices.tag(df).groupBy("key", SLICE_COLUMN).count()
    assert 10 < slices.count <= 60
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 2_500
    assert slice_sizes_df.filter(f"key != -1 AND {SLICE_COLUMN} != 0").isEmpty()


def test_small_groups_are_not_split(spark, tiny_slices):
    assert Slices.of(spark.range(100), ["id"], ["id"]).count == 1


def test_trailing_mean_spans_block_boundaries(spark, either_slicing):
    values = [
        None if 5 <= position < 9 else position * position for position in range(1, 21)
    ]
    df = create_local_df(spark, enumerate(values, start=1), {"n": "bigint", "x": "int"})
    actual = collect_by_key(
        add_trailing_mean(df, [], "n", name="mean", value="x", length=3), "n"
    )
    for position in range(1, 21):
        window = [
            value
            for value in values[max(position - 3, 0) : position]
            if value is not None
        ]
        assert actual[position]["mean"] == (
            pytest.approx(fmean(window)) if window else None
        )
