"""Cascading deletion of games from the warehouse, leaving no orphaned rows."""

from __future__ import annotations

from pyspark.sql import Column

from hoopline.operators.plays import build_game_slices
from hoopline.schemas import PLAY_KEY
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import scratch_tables


def delete_games(warehouse: Warehouse, condition: Column) -> None:
    """Delete the games that match ``condition``, along with their plays and predictions.

    Child rows are deleted before their parents, so referential integrity always holds and an
    interrupted run can use the remaining games to find what is left to delete.
    """
    warehouse.games.prepare()
    warehouse.plays.prepare()
    with scratch_tables(warehouse.spark) as materialize:
        game_keys = materialize(
            warehouse.games.read().filter(condition).select("game_id")
        )
        candidates = warehouse.plays.read_near(game_keys)
        play_keys = materialize(
            build_game_slices(candidates)
            .join(candidates, game_keys, "left_semi")
            .select(*PLAY_KEY)
        )
        warehouse.predictions.delete(play_keys)
        warehouse.plays.delete(play_keys)
        warehouse.games.delete(game_keys)
