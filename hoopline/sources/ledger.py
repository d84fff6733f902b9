"""Record ingest runs and training runs in the warehouse's ledger tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.operators.ingest_runs import compute_run_totals
from hoopline.sources.keyed_table import KeyedTable
from hoopline.storage import Folder, checkpoint

_RUN_ID_MARKER_PREFIX = "run-id-"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_run_id() -> str:
    return str(uuid.uuid4())


def get_or_create_run_id(spark: SparkSession, run_folder: str) -> str:
    """Return the run id persisted in ``run_folder``, so a resumed run reuses its ledger entry."""
    folder = Folder(spark, run_folder)
    if not folder.has_children(prefix=_RUN_ID_MARKER_PREFIX):
        folder.touch(f"{_RUN_ID_MARKER_PREFIX}{new_run_id()}")
    return folder.children(prefix=_RUN_ID_MARKER_PREFIX)[0].removeprefix(
        _RUN_ID_MARKER_PREFIX
    )


class IngestEntries:
    """Context manager that tracks ``runs``, which have a ``source`` and ``requested_events``.

    On entry, each run is recorded in the ledger as ``running`` under its ``run_id``, or a generated
    one. An exception in the block marks the runs as failed with its message. If the process dies,
    they remain ``running``.
    """

    def __init__(self, table: KeyedTable, runs: DataFrame) -> None:
        self._table = table
        run_id = F.col("run_id") if "run_id" in runs.columns else F.expr("uuid()")
        self.opened = checkpoint(
            runs.withColumns({"run_id": run_id, "started_at": F.lit(utc_now())})
        )

    def __enter__(self) -> IngestEntries:
        running_cols = named_columns(
            finished_at="NULL", status="'running'", error="NULL"
        )
        self._table.upsert(self._without_totals().select("*", *running_cols))
        return self

    def close(
        self,
        outcomes_df: DataFrame,
        by: str = "run_id",
        error_message: str | None = None,
    ) -> DataFrame:
        """Finalize and return the ledger entries. ``by`` is the join key from outcomes to runs.

        An ``error_message`` marks the runs as failed even if all their events were loaded.
        """
        totals_df = self.opened.join(compute_run_totals(outcomes_df, by), by, "left")
        if error_message:
            totals_df = totals_df.withColumn(
                "error", F.concat_ws("; ", F.lit(error_message), "error")
            )
        finalized_df = checkpoint(_finalize_runs(totals_df))
        self._table.upsert(finalized_df)
        return finalized_df

    def __exit__(
        self, kind: type | None, failure: BaseException | None, _traceback: object
    ) -> None:
        if isinstance(failure, Exception):
            error = F.lit(f"{kind.__name__}: {failure}")
            self._table.upsert(
                _finalize_runs(self._without_totals().withColumn("error", error))
            )

    def _without_totals(self) -> DataFrame:
        return self.opened.selectExpr("*", "0 AS successful_events", "0 AS total_plays")


def _finalize_runs(runs: DataFrame) -> DataFrame:
    status = F.expr("IF(error IS NULL, 'success', 'failed')")
    filled_df = runs.fillna(0, ["successful_events", "total_plays"])
    return filled_df.withColumns({"finished_at": F.lit(utc_now()), "status": status})


def record_training_run(
    ledger: KeyedTable, metrics_df: DataFrame, run_id: str | None = None
) -> None:
    """Upsert a training run's single row of metrics, both as columns and as JSON."""
    entry_df = metrics_df.selectExpr(
        "*", "to_json(struct(* EXCEPT (model_path))) AS metrics_json"
    )
    audit_cols = {
        "run_id": F.lit(run_id or new_run_id()),
        "created_at": F.lit(utc_now()),
    }
    ledger.upsert(entry_df.withColumns(audit_cols))
