"""Score streaming prediction requests with a fixed or continuously retrained model."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.jobs.scoring import write_scoring_results
from hoopline.jobs.training import TRAINING_INPUTS, train
from hoopline.model.boosted import Boosting, WinModel
from hoopline.operators.features import trainable_games
from hoopline.operators.picking import get_top_n
from hoopline.operators.requests import validate_states, validate_requests
from hoopline.operators.season import NEWEST_TRAINING_RUN_FIRST
from hoopline.session import submit_in_background
from hoopline.sources.ledger import record_training_run
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import checkpoint
from hoopline.streaming.copies import deduplicate_within_batches
from hoopline.streaming.runner import StreamOptions


def deduplicate_and_validate_requests(
    requests: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate requests by ``request_id`` and validate them.

    A ``max_delay`` such as ``"10 days"`` sets a watermark: ids are evicted from state after that
    long, and requests that arrive even later are dropped.
    """
    requests = deduplicate_within_batches(requests, "request_id")
    if max_delay is None:
        return validate_requests(requests)
    watermarked_df = requests.withWatermark("received_at", max_delay)
    return validate_states(watermarked_df.dropDuplicatesWithinWatermark(["request_id"]))


def serve_requests(
    requests: DataFrame,
    get_model: Callable[[], WinModel],
    output_dir: str,
    options: StreamOptions,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Write each batch's responses and rejections for ``jobs.scoring.read_scoring_results``.

    ``get_model`` is called before every batch, so the model can be swapped while the stream runs.
    It is also called once up front, to fail fast if no model is available.
    """
    get_model()

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_scoring_results(batch_df, get_model(), output_dir, batch_id)

    return options.for_each_batch(
        deduplicate_and_validate_requests(requests, max_delay), score_batch
    )


class ModelRetrainer:
    """Train new model versions under ``model_dir`` as games are added to the warehouse.

    Training runs alongside the streams without blocking them. Serving discovers models through the
    training ledger, which also works across applications. A model is registered only after it has
    been saved, and is immutable from then on.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model_dir: str,
        min_new_games: int = 1,
        settings: Boosting = Boosting(),
    ) -> None:
        self.warehouse, self.folder = warehouse, model_dir
        self.min_new_games = min_new_games
        self.settings = settings
        self._loaded: WinModel | None = None
        self._games_in_training: list[int] = []

    def runs(self) -> DataFrame:
        """Return the training runs for the models in this retrainer's directory."""
        runs_df = self.warehouse.training_runs.read()
        return runs_df.filter(F.col("model_path").startswith(f"{self.folder}/"))

    def retrain_if_due(self) -> None:
        """Train a model if none exists or enough games have been added since the last run."""
        self.start_retraining()()

    def start_retraining(self) -> Callable[[], None]:
        """Start retraining, if due, on a snapshot of the plays so that ingestion can continue.

        Returns a callback that waits for training to finish and publishes the model; call it only
        once. Several models may train concurrently, and the one published last is served.
        """
        spark = self.warehouse.spark
        runs_table = self.warehouse.training_runs
        runs_table.prepare()
        plays = self.warehouse.plays.read()
        latest_run = self._latest_run()
        published_counts = (
            [latest_run.train_games + latest_run.test_games] if latest_run else []
        )
        game_count = trainable_games(plays).count()
        previous_counts = [*published_counts, *self._games_in_training]
        if previous_counts and game_count - previous_counts[-1] < self.min_new_games:
            return lambda: None
        snapshot_df = checkpoint(plays.select(*TRAINING_INPUTS))
        run_dir = f"{self.folder}/{uuid.uuid4().hex}"
        training_future = submit_in_background(
            spark,
            lambda: train(
                snapshot_df,
                f"{run_dir}/model",
                f"{run_dir}/reports",
                settings=self.settings,
            ),
        )
        self._games_in_training.append(game_count)

        def publish_model() -> None:
            self._games_in_training.remove(game_count)
            record_training_run(runs_table, training_future.result(), None)

        return publish_model

    def current(self) -> WinModel:
        """Return the latest model, reloading it only when its path has changed."""
        latest_run = self._latest_run()
        if latest_run is None:
            raise FileNotFoundError(f"No model has been trained in {self.folder} yet.")
        if self._loaded is None or self._loaded.path != latest_run.model_path:
            self._loaded = WinModel.load(self.warehouse.spark, latest_run.model_path)
        return self._loaded

    def _latest_run(self) -> Row | None:
        return get_top_n(self.runs(), NEWEST_TRAINING_RUN_FIRST, 1).first()
