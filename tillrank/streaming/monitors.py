"""Streaming jobs that maintain small metrics tables for a topic."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.dates import utc_day
from tillrank.functions.money import total, total_or_zero
from tillrank.operators.lines import with_basket_metrics, with_purchase_day
from tillrank.operators.messages import parse_messages
from tillrank.operators.totals import drop_null_customers
from tillrank.session import session_settings
from tillrank.sinks.tables import SnapshotTable
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, materialize
from tillrank.streaming.job import Batch, TopicJob

MAX_STATE_PARTITIONS = 64


class AggregateUpsertJob(TopicJob):
    """A streaming aggregation whose changed rows are upserted into ``figures`` after each batch.

    There is no watermark, so late messages update old rows. State size grows with the time range
    covered, not with the number of messages.
    """

    output_mode = "update"

    # Output schema of the aggregation. The first column is the upsert key.
    schema: str

    @cached_property
    def figures(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "figures", self.schema)

    def run(self, checkpoint: Folder | None = None) -> None:
        # Cap the state store partitions: each writes a file per batch regardless of row count.
        spark = self.topic.spark
        num_partitions = min(
            spark.sparkContext.defaultParallelism, MAX_STATE_PARTITIONS
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            super().run(checkpoint)

    def store(self, batch: Batch) -> None:
        if self.figures.holds(batch.write_id):
            # Force evaluation: Spark only updates aggregation state when the batch is computed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.figures.upsert(
                batch.rows, self.figures.schema.names[0], batch.write_id
            )


class DailyRevenue(AggregateUpsertJob):
    """Aggregates revenue and late-arrival metrics per purchase day."""

    schema = (
        "purchase_day date, purchase_count bigint, line_count bigint, revenue double, "
        "late_purchases bigint, max_delay_days int"
    )
    late_after_days = 1

    def transform(self, messages_df: DataFrame) -> DataFrame:
        purchases_df = with_purchase_day(
            parse_messages(messages_df), self.rules.date_format
        )
        delay_days = F.datediff(utc_day("published_at"), "purchase_day")
        return (
            with_basket_metrics(purchases_df)
            .filter(F.col("purchase_day").isNotNull() & (F.col("item_count") > 0))
            .groupBy("purchase_day")
            .agg(
                F.count("*").alias("purchase_count"),
                F.sum("item_count").alias("line_count"),
                total("basket_total").alias("revenue"),
                F.count_if(delay_days > self.late_after_days).alias("late_purchases"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )


class IngestWindows(AggregateUpsertJob):
    """Aggregates volume, unreadable messages and revenue over sliding windows of publish time."""

    schema = (
        "window_start timestamp, messages bigint, unreadable bigint, value_bytes bigint, "
        "line_count bigint, revenue double"
    )
    length = "60 minutes"
    slide = "15 minutes"

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return (
            with_basket_metrics(parse_messages(messages_df))
            .withColumn("value_bytes", F.octet_length("msg_value"))
            .groupBy(F.window("published_at", self.length, self.slide))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~F.col("readable")).alias("unreadable"),
                F.zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
                F.zeroifnull(F.sum("item_count")).alias("line_count"),
                total_or_zero("basket_total").alias("revenue"),
            )
            .withColumn("window_start", F.col("window.start"))
        )


class HeavyHittersJob(TopicJob):
    """Finds the customer IDs with a large share of all line items, in bounded space.

    The only state between batches is a Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
    2012) of at most ``counters`` customers. Each count is a lower bound, with an error below the
    total line count divided by ``counters``. An extra row with a null customer ID holds the total
    line count.

    Args:
        report_share: Customers with at least this share of the line items are always reported.
        ignore_share: Customers with less than this share are never reported.
    """

    def __init__(
        self,
        topic: Topic,
        folder: Folder,
        report_share: float = 0.002,
        ignore_share: float = 0.001,
    ) -> None:
        if not 0 < ignore_share < report_share <= 1:
            raise ValueError(
                "the shares must satisfy 0 < ignore_share < report_share <= 1"
            )
        super().__init__(topic, folder)
        self.ignore_share = ignore_share
        self.counters = math.ceil(2 / min(ignore_share, report_share - ignore_share))
        self.summary = SnapshotTable(
            folder / "summary", "customer_id string, lines bigint"
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        line_count = F.array_size("product")
        purchases_df = drop_null_customers(parse_messages(messages_df)).filter(
            line_count > 0
        )
        return purchases_df.select("customer_id", line_count.alias("lines"))

    def store(self, batch: Batch) -> None:
        lines_sum = F.sum("lines").alias("lines")
        previous_df = self.summary.read()
        counts_df = materialize(
            batch.rows.groupBy("customer_id").agg(lines_sum), "counts"
        )

        merged_df = (
            drop_null_customers(previous_df)
            .unionByName(counts_df)
            .groupBy("customer_id")
            .agg(lines_sum)
        )
        top_customers_df = merged_df.orderBy(F.desc("lines")).limit(self.counters + 1)
        exceeds_capacity = F.count("*").over(Window.partitionBy()) > self.counters
        decrement = F.when(
            exceeds_capacity, F.min("lines").over(Window.partitionBy())
        ).otherwise(0)
        pruned_df = top_customers_df.withColumn(
            "lines", F.col("lines") - decrement
        ).filter(F.col("lines") > 0)

        total_df = (
            previous_df.filter(F.isnull("customer_id"))
            .unionByName(counts_df)
            .agg(lines_sum)
        )
        self.summary.replace(
            pruned_df.unionByName(total_df, allowMissingColumns=True), batch.write_id
        )

    def report(self) -> DataFrame:
        """Return the heavy hitters with their ``estimated_lines`` and the exact ``total_lines``."""
        summary_df = self.summary.read()
        total_lines = (
            summary_df.filter(F.isnull("customer_id")).select("lines").scalar()
        )
        return (
            drop_null_customers(summary_df)
            .withColumnRenamed("lines", "estimated_lines")
            .withColumn("total_lines", total_lines)
            .filter(F.col("estimated_lines") > F.col("total_lines") * self.ignore_share)
        )
