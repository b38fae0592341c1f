"""Tests for Kafka topics using a fake Spark connector. All hostnames are fictitious."""

import pickle
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.support import create_df, item, collect_sorted_rows
from tillrank.jobs.consumer import score_topic
from tillrank.jobs.producer import publish_records
from tillrank.schemas import PURCHASES_SCHEMA
from tillrank.sinks.score_table import FolderScoreTable
from tillrank.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

KAFKA_RECORDS_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
NOW = datetime(2024, 8, 20)


def make_fake_kafka_source(log_dir: Path) -> type[DataSource]:
    """Return a file-backed data source with the Kafka connector's columns and options."""

    class TopicLog:
        def __init__(self, servers: str, topic: str) -> None:
            self.folder = log_dir / servers / topic

        def records(self) -> list[tuple]:
            files = sorted(self.folder.iterdir())
            messages = [
                message for file in files for message in pickle.loads(file.read_bytes())
            ]
            return [
                (*message, 0, offset, NOW) for offset, message in enumerate(messages)
            ]

    class FakeKafkaWriter(TopicLog, DataSourceWriter):
        def write(self, iterator):
            self.folder.mkdir(parents=True, exist_ok=True)
            messages = [(row.key, row.value) for row in iterator]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

    class FakeKafkaReader(TopicLog, DataSourceReader):
        def read(self, partition):
            return iter(self.records())

    class FakeKafkaStreamReader(TopicLog, DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(self.records())}

        def partitions(self, start, end):
            return [InputPartition(slice(start["offset"], end["offset"]))]

        def read(self, partition):
            return iter(self.records()[partition.value])

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_RECORDS_SCHEMA

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(
                self.options["kafka.bootstrap.servers"], self.options["topic"]
            )

        def reader(self, schema):
            return FakeKafkaReader(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )

        def streamReader(self, schema):
            return FakeKafkaStreamReader(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )

    return FakeKafkaSource


def test_publishes_and_scores_purchases_through_connector(spark, folder, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "connector", "stand_in")
    spark.dataSource.register(make_fake_kafka_source(Path(folder.path) / "logs"))
    topic = open_topic(spark, "kafka://one.example:9092/sales")
    table = FolderScoreTable(folder / "scores")
    publish_records(
        create_df(spark, [(7, "a", "08/01/2024", [item(2.5)])], PURCHASES_SCHEMA), topic
    )
    assert collect_sorted_rows(topic.read(), "msg_offset", "msg_key") == [(0, b"7")]
    for _ in range(2):
        score_topic(topic, folder / "checkpoint", table, folder / "aside")
    assert collect_sorted_rows(
        table.read(), "customer_id", "total_price", "rfm_score"
    ) == [("a", "2.5", "411")]


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    kafka_topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/sales")
    assert kafka_topic == KafkaTopic(
        spark, "one.example:9092,two.example:9092", "sales"
    )
    assert isinstance(open_topic(spark, "hdfs://lake.example/sales"), FolderTopic)
    with pytest.raises(ValueError, match="kafka://host"):
        open_topic(spark, "kafka://one.example:9092")


def test_options_default_to_earliest_offset_and_acks_all(spark):
    topic = KafkaTopic(spark, "one.example:9092", "sales", {"minPartitions": "3"})
    assert topic.read_options().items() >= {
        ("startingOffsets", "earliest"),
        ("minPartitions", "3"),
    }
    assert topic.write_options()["kafka.acks"] == "all"


def test_offsets_are_unique_across_partitions_and_ordered_within_them(spark):
    records = [
        (b"k", None, partition, offset, NOW)
        for partition in (0, 1)
        for offset in (5, 6)
    ]
    assert collect_sorted_rows(
        from_kafka_records(create_df(spark, records, KAFKA_RECORDS_SCHEMA))
    ) == [(offset, NOW, b"k", None) for offset in (5, 6, 2**44 + 5, 2**44 + 6)]
