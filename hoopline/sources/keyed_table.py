"""Upserts and deletes on a Parquet table, rewriting only the affected files.

A table is a single folder of size-bounded files. Each file holds a key range, so adjacent games
share a file, a very long game spans many, and readers can skip files using Parquet statistics.
New keys only append files. When an existing key is updated, only the files containing it are
rewritten, and their previous versions are kept under ``_replaced``. In a large commit, unchanged
rows are copied file to file and only the incoming rows are shuffled.

Swapping files is not atomic, so every commit is first written in full to a staging folder and
published from there. The next writer completes any interrupted publish. A table supports one
writer at a time.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.operators.picking import get_last_per_key
from hoopline.schemas import TableSpec, to_ddl
from hoopline.storage import COMPRESSION, Folder

DEFAULT_ROWS_PER_FILE = 1_000_000

# Metadata column stored alongside the declared columns: the feed delivery that wrote the row.
DELIVERY_ID_COLUMN = "delivery_id"

# Parallelize a write across idle cores only if each file still gets this many rows.
_MIN_ROWS_PER_TASK = 16_384
_MAX_KEY_RANGES = 64
# At this row count, range filters become too coarse, so reads are also pruned by key hash.
_MANY_ROWS, _KEY_HASHES = 100_000, 2**21
# Each copy batch broadcasts a deletion bitmap of at most one bit per row.
_ROWS_PER_COPY, _FILES_PER_COPY = 32_000_000, 64
_SAMPLES_PER_FILE = 128
_FILE_NAME_EXPR = "_metadata.file_name AS file"
_ROW_POSITION_EXPRS = (
    _FILE_NAME_EXPR,
    "_metadata.row_index DIV 64 AS word",
    "int(_metadata.row_index % 64) AS bit",
)
_DATA_PREFIX = "part-"
_SIZE_MARK = "_rows_per_file-"
_STAGING, _REPLACED = "_staging", "_replaced"
# A staged commit's manifest of replaced files is renamed through these states, in order.
_DRAFT = "_DRAFT"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

_log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Incoming rows have duplicate keys, or nulls in a key or required column."""


class IncompleteCommitError(RuntimeError):
    """A commit is being published, or was interrupted while publishing."""


@dataclass
class _StagedCommit:
    """A staging folder whose ``added`` files will supersede the ``replaced`` files."""

    stage: str
    replaced: Sequence[str] = ()


class KeyedTable:
    """A table with a unique key at ``path``. ``rows_per_file`` applies only on creation."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        self._key = list(spec.key)
        self._folder = Folder(spark, path)
        self._new_table_rows_per_file = rows_per_file

    def exists(self) -> bool:
        """Return whether the path holds a keyed table, as opposed to nothing or other data."""
        return self._folder.has_children(prefix=_SIZE_MARK)

    def prepare(self, initial_df: DataFrame | None = None) -> None:
        """Complete any interrupted commit and create the table if it is missing.

        A new table is empty or seeded from ``initial_df``, whose keys are assumed to be unique.
        """
        for staging_dir in self._unpublished():
            _log.warning("Finishing an interrupted change to %s", self.path)
            self._publish(staging_dir)
        self._folder.touch(f"{_SIZE_MARK}{self._rows_per_file}")
        if self._folder.has_children(prefix=_DATA_PREFIX):
            return
        row_count = 0 if initial_df is None else initial_df.count()
        if not row_count:
            null_exprs = [f"NULL AS {name}" for name in self.spec.columns]
            initial_df = self.spark.range(0).selectExpr(*null_exprs)
        with self._change() as commit:
            self._add_stored(commit, self._typed(initial_df), row_count)

    def read(self, first_key_value: str | None = None) -> DataFrame:
        """Read the table, optionally filtered on the first key column, such as a game id.

        The result references the current files, so read again after a commit. Raises
        ``IncompleteCommitError`` instead of exposing a table whose files are partially replaced.
        """
        if any(map(self._replaces_files, self._unpublished())):
            raise IncompleteCommitError(
                f"{self.path} is being changed, or needs prepare()."
            )
        df = self._read("").drop(DELIVERY_ID_COLUMN)
        return (
            df
            if first_key_value is None
            else df.filter(F.col(self._key[0]) == first_key_value)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the table, pruned for a join with ``rows`` on the first key column.

        A few key range filters are pushed down to the scan, which reads only the footers of files
        outside those ranges. If ``rows`` is large, the result is also filtered by key hash.
        """
        return self._near(rows).drop(DELIVERY_ID_COLUMN)

    def upsert(self, rows: DataFrame, **constant_keys: str) -> int:
        """Insert rows, fully replacing existing rows with the same key. Return the input count.

        ``constant_keys`` sets key columns, such as the model of a scoring run, to one value for all
        rows. The key check then skips those columns, and any existing rows with other values.
        """
        literals = {name: F.lit(value) for name, value in constant_keys.items()}
        return self._merge(self._typed(rows.withColumns(literals)), **constant_keys)

    def upsert_latest(
        self, rows: DataFrame, time_col: str, delivery_col: str, *tie_breakers: str
    ) -> None:
        """Upsert the latest row per key, tolerating duplicate and out-of-order deliveries.

        Rows are ranked by ``time_col``, then ``delivery_col``, then ``tie_breakers``, and the
        greatest is kept, including across calls. Rows written any other way are always replaced.
        """
        latest_df = get_last_per_key(
            rows, self._key, [time_col, delivery_col, *tie_breakers]
        )
        version = f"IF({DELIVERY_ID_COLUMN} IS NULL, NULL, struct({time_col}, {DELIVERY_ID_COLUMN}))"
        self._merge(self._typed(latest_df, delivery_col), version)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df``, whose columns are the full key or a prefix of it."""
        self.prepare()
        with self._change() as commit:
            delete_keys_df = self._stage(commit, keys_df)
            pruned_df = self._near(delete_keys_df)
            existing_df = pruned_df.selectExpr(*keys_df.columns, _FILE_NAME_EXPR)
            files_df = (
                existing_df.join(delete_keys_df, keys_df.columns, "left_semi")
                .select("file")
                .distinct()
            )
            commit.replaced = [row.file for row in files_df.collect()]
            if commit.replaced:
                replaced_df = self._read(*commit.replaced)
                if (row_count := replaced_df.count()) > self._rows_per_file:
                    self._copy_without(commit, pruned_df, delete_keys_df)
                else:
                    self._add(
                        commit,
                        replaced_df.join(delete_keys_df, keys_df.columns, "left_anti"),
                        row_count,
                    )

    def compact(self, max_small_files: int = 16) -> int:
        """Compact files under half full if there are too many. Return the number compacted."""
        self.prepare()
        row_counts_df = (
            self._read("").selectExpr(_FILE_NAME_EXPR).groupBy("file").count()
        )
        small_files = dict(
            row_counts_df.filter(f"2 * count < {self._rows_per_file}").collect()
        )
        if len(small_files) <= max_small_files:
            return 0
        with self._change() as commit:
            commit.replaced = list(small_files)
            self._add(
                commit,
                self._read(*small_files),
                sum(small_files.values()),
                spread=False,
            )
        return len(small_files)

    def _merge(
        self, rows: DataFrame, version: str = "CAST(NULL AS INT)", **constant_keys: str
    ) -> int:
        """Upsert rows whose existing ``version`` is missing or lower than the incoming one."""
        self.prepare()
        join_keys = [name for name in self._key if name not in constant_keys]
        with self._change() as commit:
            incoming_df = self._stage(commit, rows)
            pruned_df = (
                self._near_with(incoming_df, constant_keys)
                if constant_keys
                else self._near(incoming_df)
            )
            existing_df = pruned_df.selectExpr(
                *join_keys, _FILE_NAME_EXPR, f"{version} AS stored"
            )
            file_stats = self._check(
                incoming_df.selectExpr("*", f"{version} AS version"),
                existing_df,
                join_keys,
            )
            row_count, upsert_count = (
                sum(row[name] for row in file_stats) for name in ("rows", "wins")
            )
            if upsert_count < row_count:
                joined_df = incoming_df.join(existing_df, join_keys, "left")
                incoming_df = joined_df.filter(f"stored IS NULL OR {version} > stored")
                incoming_df = incoming_df.drop("file", "stored")
            commit.replaced = [row.file for row in file_stats if row.file and row.wins]
            if commit.replaced:
                replaced_df = self._read(*commit.replaced)
                if (replaced_count := replaced_df.count()) > self._rows_per_file:
                    self._copy_without(
                        commit, pruned_df, incoming_df.select(*join_keys)
                    )
                    self._add(commit, incoming_df, upsert_count)
                else:
                    unchanged_df = replaced_df.join(incoming_df, self._key, "left_anti")
                    insert_count = sum(row.rows for row in file_stats if not row.file)
                    self._add(
                        commit,
                        incoming_df.unionByName(unchanged_df),
                        replaced_count + insert_count,
                    )
            elif upsert_count:
                (self._add_stored if upsert_count == row_count else self._add)(
                    commit, incoming_df, upsert_count
                )
        _log.info(
            "%s: %d rows merged, %d files replaced",
            self.path,
            row_count,
            len(commit.replaced),
        )
        return row_count

    def _check(
        self, incoming_df: DataFrame, existing_df: DataFrame, join_keys: list[str]
    ) -> list[Row]:
        """Validate constraints and count incoming ``rows`` and ``wins`` (upserts) per ``file``."""
        required_cols = [*self._key, *self.spec.required]
        has_null = " OR ".join(f"{name} IS NULL" for name in required_cols)
        key_aggs = named_columns(
            rows="count(*)", gaps=f"count_if({has_null})", version="max(version)"
        )
        file_aggs = named_columns(
            rows="sum(rows)",
            repeats="sum(rows - 1)",
            gaps="sum(gaps)",
            wins="count_if(stored IS NULL OR version > stored)",
        )
        key_stats_df = (
            incoming_df.groupBy(*join_keys)
            .agg(*key_aggs)
            .join(existing_df, join_keys, "left")
        )
        file_stats = key_stats_df.groupBy("file").agg(*file_aggs).collect()
        if null_count := sum(row.gaps for row in file_stats):
            raise ConstraintError(
                f"{null_count} rows for {self.spec.name} lack one of {required_cols}"
            )
        if duplicate_count := sum(row.repeats for row in file_stats):
            raise ConstraintError(
                f"{duplicate_count} rows for {self.spec.name} repeat a key {self._key}"
            )
        return file_stats

    def _near(self, rows: DataFrame) -> DataFrame:
        key_col = self._key[0]
        if self.spec.columns[key_col] != "string":
            return self._read("")
        # A few keys get a bucket each and become point lookups; many keys merge into one range.
        bucket = F.expr(f"pmod(xxhash64({key_col}), {_MAX_KEY_RANGES})")
        bucket_aggs = named_columns(
            low=f"min({key_col})", high=f"max({key_col})", rows="count(*)"
        )
        bucket_stats = (
            rows.filter(f"{key_col} IS NOT NULL")
            .groupBy(bucket)
            .agg(*bucket_aggs)
            .collect()
        )
        ranges = _merge_ranges((row.low, row.high) for row in bucket_stats)
        predicates = [F.col(key_col).between(low, high) for low, high in ranges]
        pruned_df = self._read("").filter(
            reduce(operator.or_, predicates, F.lit(False))
        )
        if sum(row.rows for row in bucket_stats) < _MANY_ROWS:
            return pruned_df
        key_hash = f"pmod(xxhash64({key_col}), {_KEY_HASHES})"
        hashes_df = rows.selectExpr(f"{key_hash} AS _hash").distinct()
        return pruned_df.join(
            F.broadcast(hashes_df), F.expr(f"{key_hash} = _hash"), "left_semi"
        )

    def _near_with(self, rows: DataFrame, constant_keys: dict[str, str]) -> DataFrame:
        """Filter ``_near`` by ``constant_keys``. Skips scanning ``rows`` if nothing matches."""
        predicate = reduce(
            operator.and_,
            (F.col(name) == value for name, value in constant_keys.items()),
        )
        existing_df = self._read("")
        if existing_df.filter(predicate).isEmpty():
            return existing_df.filter(F.lit(False))
        return self._near(rows).filter(predicate)

    @contextmanager
    def _change(self) -> Iterator[_StagedCommit]:
        with self._folder.scratch(_STAGING) as staging_dir:
            commit = _StagedCommit(staging_dir)
            yield commit
            self._folder.write_text(
                f"{staging_dir}/{_DRAFT}", "\n".join(commit.replaced)
            )
            self._folder.rename(f"{staging_dir}/{_DRAFT}", f"{staging_dir}/{_READY}")
            self._publish(staging_dir)

    def _unpublished(self) -> list[str]:
        staging_dirs = [
            f"{_STAGING}/{name}" for name in self._folder.children(_STAGING)
        ]
        return [
            staging_dir
            for staging_dir in staging_dirs
            if self._folder.exists(f"{staging_dir}/{_READY}")
        ]

    def _replaces_files(self, staging_dir: str) -> bool:
        return self._folder.exists(staging_dir.replace(_STAGING, _REPLACED))

    def _publish(self, staging_dir: str) -> None:
        """Publish a staged commit. Idempotent, so it is safe to retry after any interruption."""
        replaced_files = self._folder.read_text(f"{staging_dir}/{_READY}").split()
        self._folder.move(
            filter(self._folder.exists, replaced_files),
            staging_dir.replace(_STAGING, _REPLACED),
        )
        added_files = self._folder.children(f"{staging_dir}/added", _DATA_PREFIX)
        self._folder.move((f"{staging_dir}/added/{name}" for name in added_files), "")
        self._folder.rename(f"{staging_dir}/{_READY}", f"{staging_dir}/{_PUBLISHED}")

    def _stage(
        self, commit: _StagedCommit, rows: DataFrame, name: str = "incoming"
    ) -> DataFrame:
        """Materialize rows in staging, which also gives Spark their size for join planning."""
        path = f"{self.path}/{commit.stage}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _copy_without(
        self, commit: _StagedCommit, pruned_df: DataFrame, keys_df: DataFrame
    ) -> None:
        """Stage a copy of each replaced file, excluding rows that match ``keys_df``.

        Only the keys and row positions of ``pruned_df`` go through the join. It yields a deletion
        bitmap of the matching positions, which is then used to filter each file scan.
        """
        bitmap_df = (
            pruned_df.selectExpr(*keys_df.columns, *_ROW_POSITION_EXPRS)
            .join(keys_df, keys_df.columns, "left_semi")
            .groupBy("file", "word")
            .agg(*named_columns(marked="bit_or(shiftleft(1L, bit))"))
        )
        bitmap_df = self._stage(commit, bitmap_df, "marks")
        batch_size = min(
            math.ceil(_ROWS_PER_COPY / self._rows_per_file), _FILES_PER_COPY
        )
        for start in range(0, len(commit.replaced), batch_size):
            file_names = list(commit.replaced[start : start + batch_size])
            # Scan each file separately so their key ranges are not mixed in the output.
            scans = [
                self._read(name).selectExpr("*", *_ROW_POSITION_EXPRS)
                for name in file_names
            ]
            batch_bitmap_df = F.broadcast(
                bitmap_df.filter(F.col("file").isin(file_names))
            )
            joined_df = reduce(DataFrame.union, scans).join(
                batch_bitmap_df, ["file", "word"], "left"
            )
            self._write(
                commit, joined_df.filter("marked IS NULL OR getbit(marked, bit) = 0")
            )

    def _add_stored(
        self, commit: _StagedCommit, rows: DataFrame, row_count: int
    ) -> None:
        """Like ``_add``, for rows that are cheap to rescan. Avoids the shuffle where possible."""
        if row_count > min(self._rows_per_file, _MANY_ROWS) and self._lie_in_ranges(
            rows, row_count
        ):
            self._write(commit, rows)
        else:
            self._add(commit, rows, row_count)

    def _lie_in_ranges(self, rows: DataFrame, row_count: int) -> bool:
        """Estimate whether writing rows as is would cluster files by the first key column."""
        num_files = max(
            row_count / self._rows_per_file, self.spark.sparkContext.defaultParallelism
        )
        file_index_expr = (
            f"monotonically_increasing_id() % {2**33} DIV {self._rows_per_file}"
        )
        layout_df = rows.selectExpr(
            self._key[0], "spark_partition_id()", file_index_expr
        )
        sample = layout_df.sample(
            min(num_files * _SAMPLES_PER_FILE / row_count, 1.0), seed=0
        ).collect()
        sorted_sample = sorted(row for row in sample if row[0] is not None)
        return 4 * sum(
            prev[1:] != curr[1:] for prev, curr in pairwise(sorted_sample)
        ) < len(sorted_sample)

    def _add(
        self,
        commit: _StagedCommit,
        rows: DataFrame,
        row_count: int,
        spread: bool = True,
    ) -> None:
        """Stage rows as files range-partitioned by key. ``row_count`` may be an estimate."""
        parallelism = self.spark.sparkContext.defaultParallelism if spread else 1
        min_files = math.ceil(row_count / self._rows_per_file)
        num_files = max(min_files, min(row_count // _MIN_ROWS_PER_TASK, parallelism))
        partitioned_df = (
            rows.repartitionByRange(num_files, *self._key)
            if num_files > 1
            else rows.repartition(1)
        )
        self._write(commit, partitioned_df.sortWithinPartitions(*self._key))

    def _write(self, commit: _StagedCommit, rows: DataFrame) -> None:
        writer = rows.selectExpr(*self.spec.columns, DELIVERY_ID_COLUMN).write
        writer = writer.options(
            maxRecordsPerFile=self._rows_per_file, compression=COMPRESSION
        )
        writer.parquet(f"{self.path}/{commit.stage}/added", mode="append")

    def _read(self, *file_names: str) -> DataFrame:
        schema = to_ddl({**self.spec.columns, DELIVERY_ID_COLUMN: "bigint"})
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in file_names)
        )

    def _typed(self, rows: DataFrame, delivery_expr: str = "NULL") -> DataFrame:
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]
        return rows.selectExpr(
            *casts, f"CAST({delivery_expr} AS BIGINT) AS {DELIVERY_ID_COLUMN}"
        )

    @cached_property
    def _rows_per_file(self) -> int:
        if marker_files := self._folder.children(prefix=_SIZE_MARK):
            return int(marker_files[0].removeprefix(_SIZE_MARK))
        if self._folder.has_children():
            raise ValueError(
                f"{self.path} holds other data; import it into a new warehouse."
            )
        return self._new_table_rows_per_file


def _merge_ranges(ranges: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    merged: list[tuple[str, str]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            low, prev_high = merged.pop()
            high = max(high, prev_high)
        merged.append((low, high))
    return merged
