"""Read Parquet tables stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillrank import schemas
from tillrank.storage import Folder

# Explicit schemas avoid a schema inference job over the file footers, and ensure that timestamps
# stored without a time zone are read as UTC.
TABLE_SCHEMAS = {
    "purchases": schemas.PURCHASES_SCHEMA,
    "feed_responses": schemas.FEED_RESPONSES_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "stored_scores": schemas.STORED_SCORES_SCHEMA,
    "raw_archive": schemas.RAW_ARCHIVE_SCHEMA,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "part": "p_partkey bigint, p_retailprice double",
}

_JSON_TABLES = ("feed_responses", "topic_messages", "raw_archive")

# The minimum bytes of compressed JSON that justify a task, and the bytes per core above which a
# scan already has enough partitions.
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_BYTES_PER_CORE = 16 << 20


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return a table's location, which is a single Parquet file or a folder of them."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`TABLE_SCHEMAS`."""
    folder = get_table_folder(spark, data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder.path)
    return repartition_for_parsing(df, folder) if name in _JSON_TABLES else df


def repartition_for_parsing(df: DataFrame, source: Folder) -> DataFrame:
    """Repartition a scan of a few small files across the cores; return other scans unchanged.

    Spark sizes tasks by bytes on disk, but parsing 1 MB of compressed JSON takes as long as
    scanning 100 MB.
    """
    num_files, total_bytes = source.usage()
    num_cores = source.spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    if num_files < num_partitions and total_bytes < num_cores * _MAX_BYTES_PER_CORE:
        return df.repartition(num_partitions)
    return df
