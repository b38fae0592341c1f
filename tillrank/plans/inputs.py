"""Adapters that expose a data folder's tables as job inputs: line items, topics, files and SQL."""

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.operators.joins import lookup_join
from tillrank.operators.lines import explode_line_items
from tillrank.operators.scoring import score_lines
from tillrank.operators.totals import customer_totals, with_metrics
from tillrank.sinks.jdbc import connect
from tillrank.sinks.score_table import FolderScoreTable, JdbcScoreTable, ScoreTable
from tillrank.sources.json_arrays import find_array_files
from tillrank.sources.replay import Replay
from tillrank.sources.tables import read_table, get_table_folder
from tillrank.sources.topics import FolderTopic
from tillrank.storage import materialize, new_scratch_folder

logger = logging.getLogger(__name__)

# Spark config key for the JDBC URL of the database where plans may create score tables.
JDBC_URL_SETTING = "spark.tillrank.jdbc.url"


def purchase_lines(
    spark: SparkSession, data_dir: str, names: bool = False
) -> DataFrame:
    """Read ``purchases`` and explode it into line items."""
    return explode_line_items(read_table(spark, data_dir, "purchases"), names=names)


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals from ``purchases`` and add metrics, including the null-customer group."""
    return with_metrics(
        materialize(customer_totals(purchase_lines(spark, data_dir)), "totals")
    )


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, metrics and scores for the customers in ``purchases``."""
    return score_lines(purchase_lines(spark, data_dir))


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open ``topic_messages`` for reading as a topic, without copying it."""
    return FolderTopic(get_table_folder(spark, data_dir, "topic_messages"))


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in a new scratch folder."""
    folder = new_scratch_folder(spark, "topic")
    folder.create()
    return FolderTopic(folder)


def daily_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of ``topic_messages`` in daily batches."""
    return Replay.by_day(read_table(spark, data_dir, "topic_messages"))


def ordered_replay(spark: SparkSession, data_dir: str, deliveries: int = 3) -> Replay:
    """Create a replay of ``topic_messages`` in offset order, split into ``deliveries`` batches."""
    return Replay.by_offset(read_table(spark, data_dir, "topic_messages"), deliveries)


def unpack_export_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``export_lines`` as files in a scratch folder and return its path.

    Each JSON array is written as a single file in line order. JSON Lines files may be split into
    arbitrary part files.
    """
    folder = new_scratch_folder(spark, "export")
    lines = read_table(spark, data_dir, "export_lines").select(
        F.xxhash64("file_name").alias("file"),
        F.lit(0).alias("split"),
        F.col("line_id").alias("line"),
        F.col("line_text").alias("value"),
    )
    if (array_files := find_array_files(lines)) is not None:
        array_lines = lookup_join(lines, array_files, "file", "left_semi").repartition(
            "file"
        )
        sorted_lines = array_lines.sortWithinPartitions("file", "line").select(
            "file", "value"
        )
        sorted_lines.write.partitionBy("file").text((folder / "arrays").path)
        lines = lookup_join(lines, array_files, "file", "left_anti")
    lines.select("file", "value").write.partitionBy("file").text(
        (folder / "lines").path
    )
    return folder.path


@contextmanager
def new_score_table(spark: SparkSession) -> Iterator[ScoreTable]:
    """Yield a handle to a score table that doesn't exist yet, valid until the context exits.

    Uses the database at ``spark.tillrank.jdbc.url`` if set. Otherwise falls back to an embedded
    Derby database, or to a folder if the executors run in separate processes and so can't access
    an embedded database.
    """
    suffix = uuid.uuid4().hex[:12]
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        yield JdbcScoreTable(spark, url, f"rfm_scores_{suffix}")
    elif spark.sparkContext.master.partition("[")[0] == "local":
        with embedded_database(spark, f"scores_{suffix}") as url:
            yield JdbcScoreTable(spark, url)
    else:
        logger.warning(
            "%s is not set; keeping the score table in a folder", JDBC_URL_SETTING
        )
        yield FolderScoreTable(new_scratch_folder(spark, "scores"))


@contextmanager
def embedded_database(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary in-memory Derby database in the driver JVM and yield its JDBC URL."""
    # Derby would otherwise write a log file to the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    url = f"jdbc:derby:memory:{name}"
    connect(spark, f"{url};create=true", {}).close()
    try:
        yield url
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            connect(spark, f"{url};drop=true", {})
