"""Replay recorded messages into a topic so that a streaming job consumes them in batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import utc_day
from tillrank.sources.topics import FolderTopic
from tillrank.storage import new_scratch_folder

# Small row groups let several tasks read one file, keeping parallelism when a batch has few files.
_ROW_GROUP_BYTES = 4 << 20


class Replay:
    """Splits recorded messages into batches and publishes them in turn to a new, empty ``topic``.

    All batches are written in a single pass; publishing one only renames its folder.
    """

    def __init__(self, messages: DataFrame, batch_key: Column) -> None:
        folder = new_scratch_folder(messages.sparkSession, "replay")
        self.topic = FolderTopic(folder / "topic")
        self.topic.folder.create()
        self._pending = folder / "pending"
        writer = messages.withColumn("delivery", batch_key).write.partitionBy(
            "delivery"
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._pending.path
        )

    @classmethod
    def by_day(cls, messages: DataFrame) -> "Replay":
        """Create a replay with one batch per UTC day of ``published_at``."""
        return cls(messages, utc_day("published_at"))

    @classmethod
    def by_offset(cls, messages: DataFrame, num_batches: int = 3) -> "Replay":
        """Create a replay with two or more similarly sized batches, ordered by ``msg_offset``."""
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            messages.agg(F.percentile_approx("msg_offset", quantiles, 100)).first()[0]
            or []
        )
        batch_index = sum(
            ((F.col("msg_offset") > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        return cls(
            messages, F.lpad(batch_index.cast("string"), len(str(num_batches)), "0")
        )

    def pending(self) -> list[str]:
        """Return the names of the batches not yet published."""
        return [name.removeprefix("delivery=") for name in self._pending.names()]

    def deliver(self, name: str) -> None:
        """Publish a batch to the topic. This is a no-op if the batch has no messages."""
        source = self._pending / f"delivery={name}"
        if source.exists():
            self.topic.adopt(source)

    def play(self, consume: Callable[[], None]) -> None:
        """Publish the pending batches in name order, calling ``consume`` after each."""
        for name in self.pending():
            self.deliver(name)
            consume()
