"""End-to-end pipeline from landing zone documents to a published snapshot."""

from __future__ import annotations

import datetime as dt

from hoopline.jobs import ingest, publishing, scoring, training
from hoopline.model.boosted import Boosting
from hoopline.sources.landing import Landing
from hoopline.sources.ledger import get_or_create_run_id
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import Folder


def refresh_season(
    warehouse: Warehouse,
    landing: Landing,
    run_folder: str,
    snapshot_folder: str,
    start_date: dt.date | None,
    end_date: dt.date | None = None,
    *,
    today: dt.date | None = None,
    settings: Boosting = Boosting(),
) -> list[str]:
    """Ingest a date range, train a model, score every play and export. Returns the stages run.

    The model, its reports and a completion marker per stage are written to ``run_folder``. Use a
    new folder for each refresh, or reuse one to resume an interrupted run: completed stages are
    skipped, and the interrupted stage is safe to rerun. The ingestion and training run logs each
    get one entry, under a run id persisted in the folder. Events that fail to load do not abort
    the pipeline.
    """
    model_path = f"{run_folder}/model"
    run_id = get_or_create_run_id(warehouse.spark, run_folder)
    date_args = (start_date, end_date, today)
    stages = {
        "ingest": lambda: ingest.backfill(
            warehouse, landing, *date_args, run_id=run_id
        ),
        "train": lambda: training.train(
            warehouse.plays.read(),
            model_path,
            f"{run_folder}/reports",
            runs=warehouse.training_runs,
            run_id=run_id,
            settings=settings,
        ),
        "score": lambda: scoring.score_warehouse(warehouse, model_path, as_latest=True),
        "export": lambda: publishing.export_snapshot(
            warehouse.games.read(),
            warehouse.plays.read(),
            warehouse.predictions.read(),
            snapshot_folder,
        ),
    }
    markers = Folder(warehouse.spark, f"{run_folder}/finished")
    pending_stages = [name for name in stages if not markers.exists(name)]
    for name in pending_stages:
        stages[name]()
        markers.touch(name)
    return pending_stages
