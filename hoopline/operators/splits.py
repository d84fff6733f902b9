"""Game-level train/test splits, stratified by label.

All plays of a game share a label, so a play-level split would cause label leakage. Games are ordered
by a seeded hash of their ID, which is independent of partitioning, row order and task retries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.operators.features import build_training_frame
from hoopline.operators.skew import scan_in_order
from hoopline.storage import checkpoint

# Default fraction of games held out for testing, and default random seed.
TEST_SIZE = 0.2
SEED = 42

_log = logging.getLogger(__name__)


class NotEnoughGamesError(ValueError):
    """Raised when there are too few games, overall or per label, to train and evaluate a model."""


@dataclass(frozen=True)
class Split:
    """Games with their assigned ``side`` (``train`` or ``test``), and the size of each set."""

    games: DataFrame
    train_games: int
    test_games: int
    train_rows: int
    test_rows: int

    def side(self, name: str) -> DataFrame:
        """Return the games in the ``train`` or ``test`` set."""
        return self.games.filter(F.col("side") == name).drop("side")

    def frame(self, plays: DataFrame, name: str) -> DataFrame:
        """Build the training frame for the ``train`` or ``test`` set."""
        # A checkpoint has no size statistics, so Spark cannot tell if it is small enough to broadcast.
        game_count = self.train_games if name == "train" else self.test_games
        return build_training_frame(plays, self.side(name), game_count)


def _add_stratified_rank(games: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a 1-based pseudorandom rank per label, and ``label_games``, the label's count."""
    return scan_in_order(
        games,
        ["home_win"],
        [f"xxhash64({seed:d}L, game_id)", "game_id"],
        position="draw",
        overall={"label_games": "1L"},
    )


def compute_split_sizes(games: DataFrame) -> DataFrame:
    """Count the games, rows and home wins in the train and test sets."""
    return games.groupBy("side").agg(
        *named_columns(
            games="count(*)",
            frame_rows="sum(frame_rows)",
            home_wins="count_if(home_win = 1)",
        )
    )


def split_games(
    games: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED, min_games: int = 0
) -> Split:
    """Split ``trainable_games`` into train and test sets, stratified by label.

    Each label's test count is rounded half to even, with a minimum of one. Raises
    ``NotEnoughGamesError`` if there are fewer than ``min_games`` games or either set lacks a label.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    is_test = f"draw <= greatest(1, rint(label_games * {float(test_size)!r}D))"
    side_expr = f"IF({is_test}, 'test', 'train') AS side"
    assigned_games = checkpoint(
        _add_stratified_rank(games, seed).selectExpr(*games.columns, side_expr)
    )
    sizes = {row.side: row for row in compute_split_sizes(assigned_games).collect()}
    total_games = sum(size.games for size in sizes.values())
    if total_games < min_games:
        raise NotEnoughGamesError(
            f"Training needs {min_games} games, and there are {total_games}."
        )
    for side in ("train", "test"):
        if side not in sizes or not 0 < sizes[side].home_wins < sizes[side].games:
            raise NotEnoughGamesError(
                f"The {side} side needs both home wins and home losses."
            )
    train, test = sizes["train"], sizes["test"]
    _log.info("Split games: %s, %s", train.asDict(), test.asDict())
    return Split(
        assigned_games, train.games, test.games, train.frame_rows, test.frame_rows
    )


def assign_stratified_folds(
    games: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` so that each label's game counts differ by at most one across folds."""
    fold_expr = f"CAST((draw - 1) % {num_folds:d} AS INT) AS fold"
    return _add_stratified_rank(games, seed).selectExpr(*games.columns, fold_expr)
