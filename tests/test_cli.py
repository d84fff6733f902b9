"""End-to-end CLI tests, from a synthetic feed of local files to a season report."""

from __future__ import annotations

import json

import pytest

from hoopline import cli
from hoopline.jobs import fetch
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import Folder
from tests.support import SimulatedCrash, make_game_document, stop

GAME_COUNT = 24


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *flags]) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def feed_url(tmp_path):
    """Create a one-day feed where the first team to lead always wins and one event has no summary."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    events = [{"id": event_id} for event_id in range(1, GAME_COUNT + 2)]
    (feed_dir / "20250601.json").write_text(json.dumps({"events": events}))
    for event_id in range(1, GAME_COUNT + 1):
        lead = event_id if event_id % 2 else -event_id
        document = make_game_document(
            "FINAL", ("a", 40 + lead, 40), ("b", 80 + lead, 80)
        )
        (feed_dir / f"{event_id}.json").write_text(json.dumps(document))
    return f"{feed_dir.as_uri()}/{{key}}.json"


def crash_before_marker(stage, original_touch=Folder.touch):
    return lambda folder, name: (
        stop() if name == stage else original_touch(folder, name)
    )


def test_end_to_end_pipeline_resumes_after_crash_in_each_stage(
    spark, run, feed_url, tmp_path, monkeypatch
):
    warehouse_dir, landing_dir, snapshot_dir = (
        tmp_path / name for name in ("warehouse", "landing", "snapshot")
    )
    monkeypatch.setattr(fetch, "sleep", lambda seconds: None)
    assert "model_predictions" in run(
        "init", warehouse=warehouse_dir, rows_per_file=100
    )

    source_options = {"landing": landing_dir, "start_date": "2025-06-01"}
    url_options = {"scoreboard_url": feed_url, "summary_url": feed_url}
    download_result = run(
        "download",
        status=1,
        run_folder=tmp_path / "calls",
        **source_options,
        **url_options,
    )
    assert download_result == {"fetched": GAME_COUNT + 1, "failed": 1}

    pipeline_options = {
        "warehouse": warehouse_dir,
        "run_folder": tmp_path / "run",
        "output": snapshot_dir,
        "trees": 2,
    }
    for stage in ("ingest", "train", "score", "export"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "touch", crash_before_marker(stage))
            run("refresh-season", **pipeline_options, **source_options)
    assert run("refresh-season", **pipeline_options, **source_options) == {
        "stages_run": ["export"]
    }

    warehouse = Warehouse(spark, str(warehouse_dir))
    (ingest_run,), (training_run,) = (
        table.read().collect() for table in warehouse.tables[3:]
    )
    assert (ingest_run.status, ingest_run.successful_events) == ("failed", GAME_COUNT)
    assert json.loads(training_run.metrics_json)["roc_auc"] == training_run.roc_auc == 1

    csv_options = {
        "games_csv": snapshot_dir / "games.csv",
        "plays_csv": snapshot_dir / "plays.csv",
    }
    report_metrics = run("report", output=tmp_path / "report", **csv_options)
    assert (report_metrics["games"], report_metrics["scored_plays"]) == (
        GAME_COUNT,
        2 * GAME_COUNT,
    )

    run("query", name="game_stats", tables=warehouse_dir, output=tmp_path / "stats")
    stats = spark.read.parquet(str(tmp_path / "stats")).collect()
    assert len(stats) == GAME_COUNT
    assert all(
        (row.final_home_win_probability > 0.5) == (row.winner == "Home")
        for row in stats
    )

    predict_options = {
        "model_path": training_run.model_path,
        "seconds_remaining": 60,
        "away_score": 80,
    }
    assert (
        run("predict", period=4, home_score=95, **predict_options)[
            "home_win_probability"
        ]
        > 0.5
    )
    validation_error = run(
        "predict", status=1, period=9, home_score=95, **predict_options
    )
    assert validation_error == {"out_of_bounds": ["period"]}


def test_query_command_lists_queries_with_descriptions(run):
    assert "team_standings" in run("query")
    assert "ranked by winning share" in run("query", status=1, name="no such query")
