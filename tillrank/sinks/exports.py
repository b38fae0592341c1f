"""Exports to fixed paths for external consumers.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed run leaves
no data. These exports are written to a staging folder and then swapped in. The old files are kept
under ``_replaced``, which readers skip, so that a bad export can be rolled back.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tillrank.storage import Folder

CURRENT_EXPORT = "current"


def overwrite_export(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the export at ``<folder>/current`` with ``df`` and read it back."""
    staging = folder.staging()
    df.write.parquet(staging.path)
    _replace_folder(staging, folder, CURRENT_EXPORT)
    return folder.spark.read.schema(df.schema).parquet((folder / CURRENT_EXPORT).path)


def overwrite_date_partitions(
    df: DataFrame, folder: Folder, partition_col: str, days: Sequence[date]
) -> None:
    """Overwrite only the partitions for ``days`` in a table partitioned by ``partition_col``.

    Unlike Spark's dynamic partition overwrite, this empties a listed day that has no rows in ``df``.
    """
    staging = folder.staging()
    df.write.partitionBy(partition_col).parquet(staging.path)
    for day in set(days):
        partition_name = f"{partition_col}={day.isoformat()}"
        (staging / partition_name).create()
        _replace_folder(staging / partition_name, folder, partition_name)


def _replace_folder(source: Folder, parent: Folder, name: str) -> None:
    target = parent / name
    if target.exists():
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        target.move_to(parent / "_replaced" / backup_id / name)
    source.move_to(target)
