"""Plans that run the streaming jobs against the recorded topic.

Where batch boundaries matter, the topic is replayed in batches and the job runs after each one: it
resumes from its checkpoint, processes all new messages and stops, as it would under a scheduler.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.functions.money import gross_to_money, money_to_double, total
from tillrank.operators.lines import with_basket_metrics
from tillrank.operators.messages import parse_messages
from tillrank.operators.scoring import compute_cut_points
from tillrank.plans.inputs import (
    daily_replay,
    create_empty_topic,
    ordered_replay,
    purchase_metrics,
    open_recorded_topic,
)
from tillrank.schemas import SCORE_COLUMNS
from tillrank.sources.replay import Replay
from tillrank.sources.tables import read_table
from tillrank.storage import new_scratch_folder
from tillrank.streaming.drill import run_until_crash
from tillrank.streaming.ingest import (
    Archiver,
    DeduplicationJob,
    PurchaseUpserts,
    Quarantine,
    ingest_line_items,
    read_ingested_line_items,
)
from tillrank.streaming.monitors import DailyRevenue, HeavyHittersJob, IngestWindows
from tillrank.streaming.scoring import (
    BackfilledTotalsJob,
    BatchScores,
    CumulativeScores,
    ScoreChanges,
)
from tillrank.streaming.signals import ScoreTaggingJob, SpendAlertsJob

FIRST_RUN_UNTIL = datetime(2024, 8, 24, tzinfo=UTC)


def stream_rfm_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores independently for each daily batch."""
    replay = daily_replay(spark, data_dir)
    job = BatchScores(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.scores.read().select("batch_day", *SCORE_COLUMNS)


def stream_resume_scoring(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Score in three runs sharing a checkpoint: early messages, remaining messages, no new data."""
    messages = read_table(spark, data_dir, "topic_messages")
    replay = Replay(
        messages, F.when(F.col("published_at") < first_run_until, 1).otherwise(2)
    )
    job_folder = new_scratch_folder(spark, "job")
    for run_no in (1, 2, 3):
        replay.deliver(str(run_no))
        job = BatchScores(replay.topic, job_folder, run_no=run_no)
        job.run()
    return job.scores.read().select("run_no", *SCORE_COLUMNS)


def replay_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all scores for each day by reprocessing the topic from the beginning."""
    replay = daily_replay(spark, data_dir)
    job = BatchScores(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run_from_start)
    return job.scores.read().select(F.col("batch_day").alias("run_day"), *SCORE_COLUMNS)


def retry_failed_run(
    spark: SparkSession, data_dir: str, failing_batch: int = 2
) -> DataFrame:
    """Summarize the daily scores stored after a crash and restart, which must not duplicate rows."""
    replay = daily_replay(spark, data_dir)
    job = BatchScores(replay.topic, new_scratch_folder(spark, "job"))
    days = replay.pending()
    for batch_no, day in enumerate(days, start=1):
        replay.deliver(day)
        if batch_no == min(failing_batch, len(days)):
            run_until_crash(job)
        job.run()
    stored_scores = job.scores.read()
    return stored_scores.groupBy("batch_day", "rfm_score").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("customer_id").alias("customers"),
        total(gross_to_money(F.col("total_price"))).alias("total_price"),
    )


def stream_rfm_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a snapshot of full-history scores, reading each message once."""
    replay = ordered_replay(spark, data_dir)
    job = CumulativeScores(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.snapshot.read()


def stream_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day changes in each customer's full-history RFM score."""
    replay = daily_replay(spark, data_dir)
    job = ScoreChanges(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.changes.read()


def backfill_then_stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from totals backfilled from purchase history, then updated from the topic."""
    replay = ordered_replay(spark, data_dir)
    job = BackfilledTotalsJob(replay.topic, new_scratch_folder(spark, "job"))
    job.backfill(read_table(spark, data_dir, "purchases"))
    replay.play(job.run)
    return job.current_scores().select(
        *SCORE_COLUMNS[:2], "frequency", *SCORE_COLUMNS[2:]
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that would lose data during scoring, with their quarantine reasons."""
    job = Quarantine(
        open_recorded_topic(spark, data_dir), new_scratch_folder(spark, "job")
    )
    job.run()
    return job.faulty.read().select("msg_offset", "reason", _value_bytes())


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's records into the raw archive and return the result."""
    job = Archiver(
        open_recorded_topic(spark, data_dir), new_scratch_folder(spark, "job")
    )
    job.take_over(read_table(spark, data_dir, "raw_archive"))
    job.run()
    is_new = F.col("from_topic").alias("is_new")
    return job.archive.read().select("product", "customer_id", "purchase_date", is_new)


def upsert_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the topic's inserts, updates and deletes to the purchase history."""
    job = PurchaseUpserts(
        open_recorded_topic(spark, data_dir), new_scratch_folder(spark, "job")
    )
    job.take_over(read_table(spark, data_dir, "purchases"))
    job.run()
    return with_basket_metrics(job.purchases()).select(
        "transaction_key",
        "customer_id",
        "purchase_date",
        "item_count",
        money_to_double("basket_total").alias("basket_total"),
        "origin",
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages into a target topic and return its contents."""
    replay = ordered_replay(spark, data_dir)
    target = create_empty_topic(spark)
    replay.play(
        DeduplicationJob(replay.topic, new_scratch_folder(spark, "job"), target).run
    )
    return parse_messages(target.read()).select(
        "msg_offset",
        "transaction_key",
        "customer_id",
        "purchase_date",
        F.array_size("product").alias("item_count"),
        _value_bytes(),
    )


def stream_line_items_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest line items into monthly partitions across a restart and summarize each month."""
    replay = ordered_replay(spark, data_dir, deliveries=2)
    job_folder = new_scratch_folder(spark, "job")
    table_folder = job_folder / "line_items"
    replay.play(
        lambda: ingest_line_items(replay.topic, job_folder / "checkpoint", table_folder)
    )
    line_items = read_ingested_line_items(table_folder)
    return line_items.groupBy("purchase_month").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("msg_offset").alias("messages"),
        F.count_distinct("customer_id").alias("customers"),
        total(gross_to_money(F.col("amount"))).alias("revenue"),
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by purchase day, updating earlier days with late-arriving purchases."""
    replay = ordered_replay(spark, data_dir)
    job = DailyRevenue(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.figures.read()


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic volume, unreadable messages and revenue over one-hour sliding windows."""
    replay = ordered_replay(spark, data_dir)
    job = IngestWindows(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.figures.read()


def stream_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter customer ids, such as shared till accounts."""
    replay = ordered_replay(spark, data_dir)
    job = HeavyHittersJob(replay.topic, new_scratch_folder(spark, "job"))
    replay.play(job.run)
    return job.report()


def stream_enrich_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming purchase with the customer's stored RFM score and a reactivation flag."""
    stored_scores = read_table(spark, data_dir, "stored_scores")
    job = ScoreTaggingJob(
        open_recorded_topic(spark, data_dir),
        new_scratch_folder(spark, "job"),
        stored_scores,
    )
    job.run()
    return job.tagged.read()


def stream_top_spender_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the first message that puts a customer's streamed spend in the historical top quartile."""
    cut_points = compute_cut_points(
        purchase_metrics(spark, data_dir).select("total_price")
    )
    threshold = cut_points["total_price"][-1] if cut_points else None
    replay = ordered_replay(spark, data_dir)
    job = SpendAlertsJob(replay.topic, new_scratch_folder(spark, "job"), threshold)
    replay.play(job.run)
    return job.alerts.read()


def _value_bytes() -> Column:
    return F.octet_length("msg_value").alias("value_bytes")
