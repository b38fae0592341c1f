"""Parquet tables with idempotent writes.

Structured Streaming replays a batch if the job fails before checkpointing it, and schedulers retry
failed jobs. Every write therefore goes to a hidden staging folder and is committed by renaming it
to ``<number>-<write id>``. Readers never see a partial write, and a write whose id is already
committed is skipped.

A table supports one writer at a time and requires a file system with atomic folder renames. Data
from earlier runs is never deleted: expiring old versions is left to the storage retention policy.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillrank.storage import Folder

logger = logging.getLogger(__name__)

FIRST_WRITE = "start"

_WRITE_ID = re.compile(r"[\w.-]{1,128}", re.ASCII)


def resolve_write_id(write_id: str | None) -> str:
    """Return ``write_id`` validated as safe for file names and SQL, or a new id if it is ``None``."""
    if write_id is None:
        return uuid.uuid4().hex
    if not _WRITE_ID.fullmatch(write_id):
        raise ValueError(
            f"a write id takes up to 128 letters, digits and _.- only: {write_id!r}"
        )
    return write_id


class CommittedWrite(NamedTuple):
    """The sequence number and id of a committed write."""

    number: int
    write_id: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.write_id}"


class _WriteLog:
    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def parts(self) -> list[CommittedWrite]:
        """List the committed writes, oldest first."""
        split_names = (name.partition("-") for name in self.folder.names())
        return [
            CommittedWrite(int(sequence_no), write_id)
            for sequence_no, _, write_id in split_names
        ]

    def holds(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed."""
        return any(commit.write_id == write_id for commit in self.parts())

    def adopt(self, source: Folder, write_id: str | None = None) -> CommittedWrite:
        """Move a folder of fully written Parquet files into the table as its next commit."""
        sequence_no = max((commit.number for commit in self.parts()), default=0) + 1
        commit = CommittedWrite(sequence_no, resolve_write_id(write_id))
        source.move_to(self.folder / commit.name)
        return commit


class _BaseTable(_WriteLog):
    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder)
        self.schema = StructType.fromDDL(schema)

    def read_parts(self, commits: Sequence[CommittedWrite]) -> DataFrame:
        """Read the rows of the given commits, or return an empty DataFrame if there are none."""
        paths = [(self.folder / commit.name).path for commit in commits]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def start_from(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``. Repeated calls are no-ops."""
        if self.parts() and not self.holds(FIRST_WRITE):
            raise RuntimeError(f"{self.folder.path} has been written to already")
        self._add(df, FIRST_WRITE)

    def _add(self, df: DataFrame, write_id: str | None) -> None:
        write_id = resolve_write_id(write_id)
        if self.holds(write_id):
            logger.info("%s already holds write %s", self.folder.path, write_id)
            return
        staging = self.folder.staging()
        df.select(*self.schema.names).to(self.schema).write.parquet(staging.path)
        self.adopt(staging, write_id)
        logger.info("%s took write %s", self.folder.path, write_id)


class AppendTable(_BaseTable):
    """An append-only table."""

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df``, unless ``write_id`` is already committed."""
        self._add(df, write_id)

    def read(self) -> DataFrame:
        return self.read_parts(self.parts())


class SnapshotTable(_BaseTable):
    """A table where each write supersedes the previous snapshot and may be derived from it."""

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Write ``df`` as the new snapshot, unless ``write_id`` is already committed."""
        self._add(df, write_id)

    def upsert(self, changes: DataFrame, key: str, write_id: str | None = None) -> None:
        """Upsert ``changes`` on the unique ``key``, replacing matched rows and inserting new ones."""
        target = self.read().select(key, F.struct(*self.schema.names).alias("old"))
        source = changes.select(key, F.struct(*self.schema.names).alias("new"))
        merged = target.join(source, key, "full").select(
            F.coalesce("new", "old").alias("row")
        )
        self.replace(merged.select("row.*"), write_id)

    def read(self) -> DataFrame:
        return self.read_parts(self.parts()[-1:])

    def read_previous(self) -> DataFrame:
        """Read the snapshot preceding the latest write."""
        return self.read_parts(self.parts()[-2:-1])


class SnapshotSet(_WriteLog):
    """A set of tables versioned together. Each version is a folder with one subfolder per table."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._own: set[CommittedWrite] = set()

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` as the new version. A failed write leaves no files behind."""
        staging = self.folder.staging()
        try:
            for name, df in tables.items():
                df.write.parquet((staging / name).path)
            self._own.add(self.adopt(staging, None if self.parts() else FIRST_WRITE))
        finally:
            staging.delete()

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        commits = self.parts()
        if not commits:
            raise FileNotFoundError(f"{self.folder.path} holds no tables yet")
        return self.folder.spark.read.parquet(
            (self.folder / commits[-1].name / name).path
        )

    def delete_own_superseded(self) -> list[str]:
        """Delete superseded versions written by this instance and return the remaining stale paths.

        The returned paths include uncommitted writes left by a killed process.
        """
        superseded = self.parts()[:-1]
        for commit in self._own.intersection(superseded):
            (self.folder / commit.name).delete()
        stale_versions = [
            *(self.folder / commit.name for commit in superseded),
            *self.folder.staged(),
        ]
        return [version.path for version in stale_versions if version.exists()]
