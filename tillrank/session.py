"""Helpers for creating and configuring Spark sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Shared till accounts skew the join keys; splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch rebuilds the same plans. These settings cache the generated code and avoid
    # walking the Python stack for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target rows per task for aggregations and sorts. It bounds memory use and doesn't affect results.
ROWS_PER_TASK = 1 << 19


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillrank")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of partitions needed to aggregate or sort ``num_rows`` rows.

    Spark sizes tasks by compressed input bytes, regardless of how many rows they expand into.
    The estimate is never less than the session's shuffle partition count.
    """
    return max(get_shuffle_partitions(spark), num_rows // ROWS_PER_TASK + 1)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
