"""Plans that write to the SQL score table, read it and report on its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.analytics import score_history
from tillrank.analytics.stored_runs import recover_runs
from tillrank.jobs.batch_scoring import CurrentScores
from tillrank.jobs.consumer import score_topic
from tillrank.jobs.daily_run import daily_run
from tillrank.operators.messages import message_lines
from tillrank.operators.scoring import score_lines, score_purchases
from tillrank.operators.stored_scores import parse_stored_scores
from tillrank.plans.inputs import (
    create_empty_topic,
    new_score_table,
    open_recorded_topic,
)
from tillrank.schemas import SCORE_COLUMNS
from tillrank.sinks.exports import overwrite_export
from tillrank.sinks.score_table import ROW_ID_COLUMN, ScoreTable, write_scores
from tillrank.sources.tables import read_table
from tillrank.storage import materialize, new_scratch_folder


def feed_to_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the recorded feed through a new topic into a new score table."""
    responses = read_table(spark, data_dir, "feed_responses")
    with new_score_table(spark) as table:
        daily_run(
            responses,
            create_empty_topic(spark),
            table,
            new_scratch_folder(spark, "run"),
            retry_delay=0,
        )
        return _materialize_score_table(table).drop("is_valid")


def topic_to_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available topic messages and append customer scores to a new score table."""
    run_dir = new_scratch_folder(spark, "run")
    with new_score_table(spark) as table:
        topic = open_recorded_topic(spark, data_dir)
        score_topic(topic, run_dir / "checkpoint", table, run_dir / "set_aside")
        return _materialize_score_table(table).drop("is_valid")


def read_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the SQL score table, parse its strings into typed columns and flag invalid rows."""
    with new_score_table(spark) as table:
        table.restore(read_table(spark, data_dir, "stored_scores"))
        return _materialize_score_table(table)


def append_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one scoring run and return the table. ``earlier_id`` is null for the new rows."""
    with new_score_table(spark) as table:
        existing_scores = read_table(spark, data_dir, "stored_scores")
        table.restore(existing_scores)
        scores = score_purchases(read_table(spark, data_dir, "purchases"))
        write_scores(scores, table, new_scratch_folder(spark, "set-aside"))

        row_id = F.col(ROW_ID_COLUMN)
        earlier_id = F.when(
            row_id <= existing_scores.select(F.max(row_id)).scalar(), row_id
        )
        return _materialize_score_table(table).select(
            row_id, earlier_id.alias("earlier_id"), *SCORE_COLUMNS
        )


def upsert_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's scores into the stored scores and return one current row per customer."""
    current_scores = CurrentScores(new_scratch_folder(spark, "current-scores"))
    current_scores.take_over(read_table(spark, data_dir, "stored_scores"))
    current_scores.merge(
        score_lines(message_lines(read_table(spark, data_dir, "topic_messages")))
    )
    return current_scores.read()


def latest_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous stored score for each customer."""
    return score_history.get_latest_scores(read_table(spark, data_dir, "stored_scores"))


def score_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an SCD Type 2 history: one row per customer and interval of unchanged RFM code."""
    intervals = score_history.build_score_intervals(
        read_table(spark, data_dir, "stored_scores")
    )
    return overwrite_export(intervals, new_scratch_folder(spark, "score-history"))


def recover_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer scoring run boundaries from the score table, which does not store run IDs."""
    return recover_runs(read_table(spark, data_dir, "stored_scores"))


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the customer count in each RFM segment over the next twelve runs."""
    return score_history.forecast_segments(read_table(spark, data_dir, "stored_scores"))


def _materialize_score_table(table: ScoreTable) -> DataFrame:
    """Return typed score rows, materialized so they stay readable after the database is dropped."""
    return parse_stored_scores(materialize(table.read(), "stored-scores"))
