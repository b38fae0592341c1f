"""Shared storage helpers and materialization of intermediate results that survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGING_DIR = "_staging"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @functools.cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @functools.cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that its contents appear at ``target`` atomically."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._file_system.delete(self._location, True)

    def staging(self) -> "Folder":
        """Return a new staging path in the folder, hidden from readers, for a write in progress."""
        return self / _STAGING_DIR / uuid.uuid4().hex

    def staged(self) -> list["Folder"]:
        """List the staging paths of in-progress or abandoned writes."""
        return [self / _STAGING_DIR / name for name in (self / _STAGING_DIR).names()]


_temporary_root: ContextVar[Folder | None] = ContextVar("temporary_root", default=None)
# Maps each shared root to this process's scratch folder under it.
_process_roots: dict[str, str] = {}


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names.

    It lasts until the enclosing :func:`temporary_scratch` block ends, or else the process.
    """
    root = _temporary_root.get() or _get_process_root(spark)
    return root / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary folder that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    temp_root = new_scratch_folder(spark, "temporary")
    token = _temporary_root.set(temp_root)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        temp_root.delete()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_process_root(spark: SparkSession) -> Folder:
    shared_root = _get_shared_root(spark)
    if shared_root not in _process_roots:
        process_root = Folder(spark, shared_root) / f"tillrank-{uuid.uuid4().hex}"
        process_root.create()
        process_root._file_system.deleteOnExit(process_root._location)
        _process_roots[shared_root] = process_root.path
    return Folder(spark, _process_roots[shared_root])


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="tillrank-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file://{root}"
