"""Check that every query with a reference SQL definition matches its DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopline.operators.skew import SLICE_ROWS_SETTING
from hoopline.plans.catalog import discover_queries
from hoopline.plans.definitions import list_defined_queries, build_reference_sql
from hoopline.schemas import GAMES, PLAYS
from tests.support import assert_same_rows, connect_duckdb

# Query results must not depend on any of these settings.
NON_DEFAULT_SETTINGS = {
    SLICE_ROWS_SETTING: "50",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CONFIG_SENSITIVE_QUERIES = [
    "comeback_wins",
    "endpoint_latency_percentiles",
    "feed_corrections",
    "filter_options",
    "game_cards",
    "game_timelines",
    "lead_change_plays",
    "model_roc_auc",
    "play_log",
    "play_quality_audit",
    "request_feature_drift",
    "season_board",
    "team_game_log",
]
CASES = [(name, "usual") for name in list_defined_queries()]
CASES += [(name, "unusual") for name in CONFIG_SENSITIVE_QUERIES]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    """Return the sample data directory and a copy with nulls in optional game and play columns."""
    null_data_dir = tmp_path_factory.mktemp("damaged")
    conn = connect_duckdb(data_dir)
    for spec in (GAMES, PLAYS):
        null_exprs = ", ".join(
            f"if(hash({', '.join(spec.key)}, '{name}') % 12 = 0, NULL, {name}) AS {name}"
            for name in spec.columns
            if name not in spec.key + spec.required
        )
        table = conn.sql(
            f"SELECT * REPLACE ({null_exprs}) FROM {spec.name}"
        ).to_arrow_table()
        pq.write_table(table, null_data_dir / f"{spec.name}.parquet")
    for path in Path(data_dir).glob("*.parquet"):
        if not (null_data_dir / path.name).exists():
            (null_data_dir / path.name).symlink_to(path.resolve())
    return {"usual": data_dir, "unusual": str(null_data_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a result future for each selected case, running them concurrently to save time."""
    sessions = {"usual": spark, "unusual": spark.newSession()}
    for setting, value in NON_DEFAULT_SETTINGS.items():
        sessions["unusual"].conf.set(setting, value)

    def run_query(name, settings):
        return discover_queries()[name](sessions[settings], folders[settings]).toArrow()

    selected = [
        (item.callspec.params["name"], item.callspec.params["settings"])
        for item in request.session.items
        if item.function is test_query_matches_its_definition
    ]
    slowest_first = sorted(
        selected, key=lambda case: not case[0].startswith(("stream", "ingest"))
    )
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in slowest_first}


@pytest.mark.parametrize(("name", "settings"), CASES)
def test_query_matches_its_definition(results, folders, name, settings):
    expected = (
        connect_duckdb(folders[settings])
        .sql(build_reference_sql(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, settings].result(), expected)
