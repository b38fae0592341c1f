"""Message topics backed by Kafka, or by a folder when no broker is available.

Both return rows matching :data:`tillrank.schemas.TOPIC_MESSAGES_SCHEMA`. ``msg_offset`` is unique
and increases in arrival order among messages with the same key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.schemas import TOPIC_MESSAGES_SCHEMA
from tillrank.sinks.tables import AppendTable
from tillrank.sources.tables import repartition_for_parsing
from tillrank.storage import Folder

# Kafka offsets are only unique per partition, so the partition ID is packed above these bits.
_KAFKA_OFFSET_BITS = 44


class Topic(Protocol):
    """An append-only log of messages with a binary key and value."""

    spark: SparkSession

    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        """Append rows of ``msg_key`` and ``msg_value``, blocking until all are durable."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest message, with no limit on batch size."""


class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per write."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._log = AppendTable(folder, TOPIC_MESSAGES_SCHEMA)

    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        """Append messages atomically, creating the topic if it does not exist.

        A repeated write with the same ``write_id`` is ignored. Messages forwarded from another
        topic keep their ``msg_offset`` and ``published_at``.
        """
        if "msg_offset" not in messages_df.columns:
            offset = F.monotonically_increasing_id() + self._next_offset()
            messages_df = messages_df.withColumn("msg_offset", offset)
        if "published_at" not in messages_df.columns:
            messages_df = messages_df.withColumn("published_at", F.current_timestamp())
        self._log.append(messages_df, write_id)

    def adopt(self, source: Folder) -> None:
        """Publish an existing folder of message files by moving it into the topic."""
        self._log.adopt(source)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no topic at {self.folder.path}")
        reader = reader.schema(TOPIC_MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return repartition_for_parsing(reader.parquet(self.folder.path), self.folder)

    def _next_offset(self) -> int:
        for commit in reversed(self._log.parts()):
            max_offset = (
                self._log.read_parts([commit]).agg(F.max("msg_offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the session.

    Attributes:
        options: Additional options for Spark's Kafka connector, such as authentication settings.
    """

    connector: ClassVar[str] = "kafka"

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        """Publish with at-least-once delivery, since Kafka cannot deduplicate by ``write_id``."""
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records_df.write.format(self.connector).options(**self.write_options()).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Read on all cores even if the topic has only one partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _load(self, reader) -> DataFrame:
        return from_kafka_records(
            reader.load(format=self.connector, **self.read_options())
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic message schema."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _KAFKA_OFFSET_BITS)
    return records_df.select(
        (partition_bits + F.col("offset")).alias("msg_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """The topic at ``kafka://host:port[,host:port]/name``, or in the folder ``location``."""
    if not location.startswith("kafka://"):
        return FolderTopic(Folder(spark, location))
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {location!r}")
    return KafkaTopic(spark, servers, name)
