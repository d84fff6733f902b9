"""Shared storage: durable checkpoints and work folders, on any Hadoop file system."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for persistent Parquet files. Compresses raw JSON and string keys far better than Snappy.
COMPRESSION = "zstd"


def _get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="hoopline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's folder on shared storage."""
    return f"{_get_shared_root(spark)}/hoopline-{spark.sparkContext.applicationId}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so the result survives executor loss."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame on shared storage until the block exits.

    Use this in loops instead of ``checkpoint``, which inherits the size estimate of the plan it
    truncates. Joins multiply those estimates, so their digit count would double every iteration
    until query planning stalls. A written table reports its actual size.
    """
    folder = Folder(spark, get_application_folder(spark))
    with folder.scratch("scratch") as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


class Folder:
    """A folder on any Hadoop file system. Names passed to its methods are relative to ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def children(self, name: str = "", prefix: str = "") -> list[str]:
        """List the sorted names starting with ``prefix`` in a folder; empty if it is missing."""
        return sorted(
            entry.getPath().getName() for entry in self._entries(name, prefix)
        )

    def has_children(self, name: str = "", prefix: str = "") -> bool:
        return len(self._entries(name, prefix)) > 0

    def _entries(self, name: str, prefix: str) -> Sequence:
        return self._file_system.globStatus(self._at(f"{name}/{prefix}*")) or ()

    def size(self, name: str = "") -> int:
        """Return the total size of a file or folder tree, in bytes."""
        return self._file_system.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._file_system.mkdirs(self._at(name))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._file_system.createNewFile(self._at(name))

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file."""
        with closing(self._file_system.create(self._at(name), False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._at(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target = self._at(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._at(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def move(self, names: Iterable[str], target_folder: str) -> None:
        """Move files into a folder concurrently, since renames are slow on remote storage."""

        def move_file(name: str) -> None:
            self.rename(name, posixpath.join(target_folder, posixpath.basename(name)))

        with ThreadPoolExecutor() as pool:
            list(pool.map(move_file, names))

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it if the block succeeds.

        The folder is kept on failure, because a later run may need it for recovery.
        """
        name = f"{parent}/{uuid.uuid4().hex}"
        self.make(name)
        yield name
        self._file_system.delete(self._at(name), True)
