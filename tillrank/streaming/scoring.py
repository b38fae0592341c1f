"""Streaming RFM scoring jobs, either per batch or cumulative over the full history."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import utc_day
from tillrank.operators.joins import filter_new_keys
from tillrank.operators.lines import explode_line_items
from tillrank.operators.messages import message_lines, parse_messages
from tillrank.operators.scoring import score_totals
from tillrank.operators.totals import customer_totals, merge_totals
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.schemas import BASKET_TYPE, CUSTOMER_TOTALS_SCHEMA, SCORES_SCHEMA
from tillrank.sinks.tables import AppendTable, SnapshotTable
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, materialize, new_scratch_folder
from tillrank.streaming.job import Batch, TopicJob

SCORES_WITH_FREQUENCY_SCHEMA = (
    "customer_id string, purchase_date timestamp, frequency bigint, total_price double, "
    "recency_score int, frequency_score int, monetary_score int, rfm_score string"
)
SCORE_CHANGES_SCHEMA = "batch_day date, customer_id string, old_score string, new_score string, had_lines boolean"


class BatchScores(TopicJob):
    """Scores each batch independently and appends the scores to a table.

    Each row includes ``batch_day``, the publish date of the batch's latest message, and the
    scheduler-assigned ``run_no``, if any.
    """

    def __init__(
        self,
        topic: Topic,
        folder: Folder,
        rules: ScoringRules = DEFAULT_RULES,
        run_no: int | None = None,
    ) -> None:
        super().__init__(topic, folder, rules)
        self.run_no = run_no
        self.scores = AppendTable(
            folder / "scores", f"run_no int, batch_day date, {SCORES_SCHEMA}"
        )

    def run_from_start(self) -> None:
        """Score the entire topic as one batch, ignoring checkpoints from earlier runs."""
        self.run(new_scratch_folder(self.topic.spark, "checkpoint"))

    def store(self, batch: Batch) -> None:
        if self.scores.holds(batch.write_id):
            return
        totals, batch_day = _compute_totals_and_batch_day(
            batch.rows, self.rules.date_format
        )
        scores = score_totals(totals, self.rules)
        metadata_cols = {
            "run_no": F.lit(self.run_no).cast("int"),
            "batch_day": batch_day,
        }
        self.scores.append(scores.withColumns(metadata_cols), batch.write_id)


class RunningTotalsJob(TopicJob):
    """Maintains running totals per customer by merging each batch into a stored table.

    No watermark is applied, so late-arriving purchases are always counted.
    """

    @cached_property
    def totals(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "totals", CUSTOMER_TOTALS_SCHEMA)

    def store(self, batch: Batch) -> None:
        if not self.totals.holds(batch.write_id):
            self.add_totals(self.batch_totals(batch.rows), batch.write_id)

    def add_totals(self, totals: DataFrame, write_id: str) -> None:
        """Merge a batch's totals into the stored totals. Idempotent per ``write_id``."""
        self.totals.replace(
            merge_totals(self.totals.read().unionByName(totals)), write_id
        )

    def batch_totals(self, messages: DataFrame) -> DataFrame:
        """Aggregate a batch of messages into incremental customer totals."""
        return customer_totals(message_lines(messages, self.rules.date_format))

    def current_scores(self) -> DataFrame:
        """Rescore all customers from the stored totals, since one purchase can shift a cutoff."""
        return score_totals(self.totals.read(), self.rules)


class CumulativeScores(RunningTotalsJob):
    """Overwrites a snapshot of all customers' full-history scores after each batch."""

    @cached_property
    def snapshot(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "snapshot", SCORES_WITH_FREQUENCY_SCHEMA)

    def store(self, batch: Batch) -> None:
        super().store(batch)
        self.snapshot.replace(self.current_scores(), batch.write_id)


class ScoreChanges(CumulativeScores):
    """Updates cumulative scores and logs RFM score changes since the previous snapshot."""

    @cached_property
    def changes(self) -> AppendTable:
        return AppendTable(self.folder / "changes", SCORE_CHANGES_SCHEMA)

    def store(self, batch: Batch) -> None:
        totals, batch_day = _compute_totals_and_batch_day(
            batch.rows, self.rules.date_format
        )
        self.add_totals(totals, batch.write_id)
        super().store(batch)
        previous_scores = self.snapshot.read_previous().select(
            "customer_id",
            F.col("rfm_score").alias("old_score"),
            F.col("frequency").alias("old_lines"),
        )
        changes = (
            self.snapshot.read()
            .withColumnRenamed("rfm_score", "new_score")
            .join(previous_scores, "customer_id", "left")
            .filter(~F.col("new_score").eqNullSafe(F.col("old_score")))
            .withColumn("had_lines", ~F.col("frequency").eqNullSafe(F.col("old_lines")))
            .withColumn("batch_day", batch_day)
        )
        self.changes.append(changes, batch.write_id)


class BackfilledTotalsJob(RunningTotalsJob):
    """Seeds running totals from the purchase history and deduplicates messages against it."""

    @cached_property
    def history_keys(self) -> AppendTable:
        return AppendTable(self.folder / "history_keys", "transaction_key string")

    def backfill(self, purchases: DataFrame) -> None:
        """Initialize totals from historical purchases before the first run. Repeats are no-ops."""
        keys = purchases.select(
            F.col("transaction_id").cast("string").alias("transaction_key")
        )
        self.totals.start_from(
            customer_totals(explode_line_items(purchases, self.rules.date_format))
        )
        self.history_keys.start_from(keys.dropna().distinct())

    def batch_totals(self, messages: DataFrame) -> DataFrame:
        line_items = message_lines(messages, self.rules.date_format)
        txn_totals = materialize(
            customer_totals(line_items, ["transaction_key"]), "transactions"
        )
        new_totals = filter_new_keys(
            txn_totals, self.history_keys.read(), "transaction_key"
        )
        return new_totals.drop("transaction_key")


def _compute_totals_and_batch_day(
    messages: DataFrame, date_format: str
) -> tuple[DataFrame, Column]:
    """Compute materialized customer totals and the latest UTC publish date in a single pass.

    Messages without line items still count toward the date, so they get a placeholder item to
    avoid being dropped by the explode.
    """
    has_lines = F.array_size("product") > 0
    product = F.when(has_lines, F.col("product")).otherwise(
        F.array(F.lit(None)).cast(BASKET_TYPE)
    )
    purchases = parse_messages(messages).withColumns(
        {"has_lines": has_lines, "product": product}
    )
    max_published_at = F.max("published_at").alias("published_at")
    totals = customer_totals(
        explode_line_items(purchases, date_format),
        ["has_lines"],
        more=[max_published_at],
    )
    totals = materialize(totals, "totals")
    batch_day = totals.agg(utc_day(F.max("published_at"))).scalar()
    return totals.filter("has_lines").drop("has_lines", "published_at"), batch_day
