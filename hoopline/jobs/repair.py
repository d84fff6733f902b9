"""Reconcile stored plays with their raw JSON, without refetching from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.normalize import reflatten_plays
from hoopline.schemas import PLAY_KEY
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.ledger import utc_now
from hoopline.storage import checkpoint


def repair_plays(plays: KeyedTable) -> DataFrame:
    """Update the derived columns of plays that no longer match their ``raw_json``.

    Returns the key, ``outcome`` and ``changed_columns`` of each ``repaired`` or ``unreadable``
    play. The table is parsed in one pass without a shuffle, and only files that contain a
    repaired play are rewritten.
    """
    plays.prepare()
    results_df = checkpoint(
        reflatten_plays(plays.read()).filter("outcome != 'unchanged'")
    )
    plays.upsert(
        results_df.filter("outcome = 'repaired'").withColumn(
            "updated_at", F.lit(utc_now())
        )
    )
    return results_df.select(*PLAY_KEY, "outcome", "changed_columns")
