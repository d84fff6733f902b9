"""Read tables from a folder that holds one Parquet dataset per table, named ``<table>.parquet``.

A warehouse uses the same layout, so every query runs on both plain files and a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.schemas import TableSpec
from hoopline.sources.keyed_table import KeyedTable
from hoopline.storage import Folder

TABLE_SUFFIX = ".parquet"


def get_table_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}{TABLE_SUFFIX}"


def get_table_size_bytes(spark: SparkSession, folder: str, spec: TableSpec) -> int:
    """Return the table's size on storage, in bytes."""
    return Folder(spark, get_table_path(folder, spec)).size()


def read_table(
    spark: SparkSession, folder: str, spec: TableSpec, game_id: str | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered to one game."""
    return (
        KeyedTable(spark, spec, get_table_path(folder, spec))
        .read(game_id)
        .selectExpr(*spec.columns)
    )


def read_ledger(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a ledger, keeping the stored type of its counts: bigint in a warehouse, else int."""
    stored_dtypes = spark.read.parquet(get_table_path(folder, spec)).dtypes
    int_cols = [name for name in spec.columns if (name, "int") in stored_dtypes]
    df = read_table(spark, folder, spec)
    return df.withColumns({name: F.col(name).cast("int") for name in int_cols})


def read_tables(
    spark: SparkSession, folder: str, *specs: TableSpec, game_id: str | None = None
) -> list[DataFrame]:
    """Read several tables, returned in the order of ``specs``."""
    return [read_table(spark, folder, spec, game_id) for spec in specs]
