"""Test corpus queries against their reference SQL, executed in DuckDB."""

from __future__ import annotations

import pytest

from hoopline.llm import definitions, queries
from tests.support import assert_same_rows, connect_duckdb

REFERENCE_SQL_BY_QUERY = {
    queries.near_copies: definitions.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: definitions.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: definitions.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = (
        connect_duckdb(data_dir).sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    )
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_small_benchmark_overlap_runs_in_one_pass_without_shuffle(
    spark, data_dir, capsys
):
    queries.benchmark_overlap(spark, data_dir).filter("contaminated").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan
