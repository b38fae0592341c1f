"""Shared streaming job logic: process available messages, write each batch once, then stop."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, temporary_scratch


class Batch(NamedTuple):
    """A micro-batch.

    Attributes:
        write_id: Idempotency key that is stable across retries and unique across batches and
            checkpoints. Sinks use it to write the batch exactly once.
    """

    rows: DataFrame
    write_id: str


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[Batch], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each new micro-batch, checkpoint the progress, then stop."""
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            write_batch(Batch(batch_df, f"{query_id.result()}-{batch_id}"))

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class TopicJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Progress is not held in memory: a new instance on the same folder resumes where the previous
    one stopped or failed.
    """

    output_mode = "append"

    def __init__(
        self, topic: Topic, folder: Folder, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        self.topic = topic
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.rules = rules

    def run(self, checkpoint: Folder | None = None) -> None:
        """Process all messages that are new since the checkpoint, then stop."""
        checkpoint = checkpoint or self.checkpoint
        process_available_batches(
            self.transform(self.topic.stream()),
            checkpoint.path,
            self.store,
            self.output_mode,
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return messages_df

    @abstractmethod
    def store(self, batch: Batch) -> None:
        """Write a batch's results. Implementations must be idempotent."""
