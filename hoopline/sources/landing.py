"""The landing zone, where feed responses and other input are stored as files before processing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hoopline.schemas import SCOREBOARDS, SUMMARIES, TableSpec
from hoopline.storage import COMPRESSION, Folder

# Feed responses are partitioned so loads can prune: scoreboards by day, and summaries by ranges of
# event ids, which increase over time. Non-numeric ids are hashed into a few shared partitions.
PARTITION_COLUMN = "section"
_PARTITION_EXPRS = {
    SCOREBOARDS: "CAST(date_format(board_date, 'yyyyMMdd') AS BIGINT)",
    SUMMARIES: "coalesce(try_cast(event_id AS BIGINT) DIV 10000, -1 - pmod(hash(event_id), 4))",
}
# Spark's default format truncates to milliseconds, which would make near-simultaneous fetches tie.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}
# Gzip files are not splittable, so a large delivery is written as many files.
_RESPONSES_PER_FILE = 2_000


def _get_file_format(spec: TableSpec) -> str:
    """Return the file format. Feed responses use gzipped JSON lines, with a raw string body."""
    return "json" if spec in _PARTITION_EXPRS else "parquet"


class Landing:
    """One folder per input dataset under ``root``, each holding any number of deliveries."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._folder = Folder(spark, root)

    def deliver(
        self, spec: TableSpec, df: DataFrame, rows_per_file: int | None = None
    ) -> None:
        """Write a delivery to a staging folder, then rename it so readers see no partial data."""
        delivery_id = uuid.uuid4().hex
        if spec in _PARTITION_EXPRS:
            output_df = df.selectExpr(
                *spec.columns, f"{_PARTITION_EXPRS[spec]} AS {PARTITION_COLUMN}"
            )
            writer = output_df.write.partitionBy(PARTITION_COLUMN).option(
                "compression", "gzip"
            )
            rows_per_file = min(
                rows_per_file or _RESPONSES_PER_FILE, _RESPONSES_PER_FILE
            )
        else:
            writer = df.selectExpr(*spec.columns).write.option(
                "compression", COMPRESSION
            )
        writer = writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file or 0)
        writer.save(f"{self.root}/_arriving/{delivery_id}", _get_file_format(spec))
        self._folder.rename(
            f"_arriving/{delivery_id}", f"{spec.name}/delivery={delivery_id}"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all deliveries of a dataset as a batch."""
        reader = self.spark.read.format(_get_file_format(spec)).schema(spec.schema)
        return reader.options(**_READ_OPTIONS).load(self._inbox(spec))

    def read_for(self, spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Read scoreboards for the given ``board_date``s, or summaries for given ``event_id``s.

        Only matching partitions are scanned. Their values are collected to the driver, as is the
        file listing.
        """
        partitions = (
            keys_df.dropna().selectExpr(_PARTITION_EXPRS[spec]).distinct().collect()
        )
        in_list = ", ".join(["NULL", *(str(partition) for (partition,) in partitions)])
        reader = self.spark.read.schema(
            f"{spec.schema}, delivery string, {PARTITION_COLUMN} bigint"
        )
        pruned_df = reader.json(self._inbox(spec), mode="FAILFAST").filter(
            f"{PARTITION_COLUMN} IN ({in_list})"
        )
        return pruned_df.join(keys_df, keys_df.columns, "left_semi").selectExpr(
            *spec.columns
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read all deliveries of a dataset as a stream."""
        reader = self.spark.readStream.format(_get_file_format(spec)).schema(
            spec.schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.options(**_READ_OPTIONS).load(self._inbox(spec))

    def _inbox(self, spec: TableSpec) -> str:
        self._folder.make(spec.name)
        return f"{self.root}/{spec.name}"
