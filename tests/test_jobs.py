"""Test the daily run, its stages and the batch jobs through the Python API and the CLI."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import create_df, item, make_message, collect_sorted_rows
from tillrank.analytics.periods import get_previous_month_ends
from tillrank.cli import main
from tillrank.jobs.batch_scoring import (
    REJECTED_PURCHASES_SCHEMA,
    CurrentScores,
    clean_and_score_purchases,
    write_snapshots,
)
from tillrank.jobs.consumer import score_topic
from tillrank.jobs.daily_run import daily_run
from tillrank.jobs.producer import REJECTED_RESPONSES_SCHEMA
from tillrank.plans.inputs import embedded_database, new_score_table
from tillrank.schemas import (
    FEED_RESPONSES_SCHEMA,
    PURCHASES_SCHEMA,
    SCORES_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillrank.sinks.score_table import FolderScoreTable, JdbcScoreTable
from tillrank.sinks.tables import AppendTable
from tillrank.streaming.ingest import Archiver, Quarantine

RECORDS = [
    {
        "transaction_id": 1,
        "customer_id": "a",
        "purchase_date": "08/25/2024",
        "product": [item(9)],
    },
    {
        "transaction_id": 2,
        "customer_id": 7,
        "purchase_date": "8/26/2024",
        "product": [item(0.125)],
    },
]
EXPECTED_STORED_SCORES = [("7", "0.13", "111"), ("a", "9.0", "413")]


@pytest.fixture
def table(spark):
    with new_score_table(spark) as score_table:
        yield score_table


@pytest.fixture
def feed(spark):
    response = (
        1,
        datetime(2024, 8, 26),
        "https://feed.example",
        200,
        json.dumps(RECORDS),
    )
    return create_df(spark, [response], FEED_RESPONSES_SCHEMA)


@pytest.fixture
def feed_file(tmp_path):
    path = tmp_path / "feed" / "page.json"
    path.parent.mkdir()
    path.write_text(json.dumps(RECORDS, indent=2))
    return path


def collect_stored_scores(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "customer_id", "total_price", "rfm_score")


def fail_after(function, failure_count: int):
    """Wrap `function` so its first `failure_count` calls complete, then raise ConnectionError."""
    failures = iter(range(failure_count))

    def flaky_wrapper(*args):
        function(*args)
        if next(failures, None) is not None:
            raise ConnectionError("made to fail")

    return flaky_wrapper


def test_consumer_resumes_from_checkpoint_or_replays_without_one(
    spark, topic, folder, table
):
    def publish_and_score(checkpoint, *messages) -> list[str]:
        if messages:
            topic.publish(create_df(spark, messages, TOPIC_MESSAGES_SCHEMA))
        score_topic(topic, checkpoint, table, folder / "aside")
        return [total for _, total, _ in collect_stored_scores(table)]

    checkpoint = folder / "checkpoint"
    with pytest.raises(FileNotFoundError, match="no topic"):
        publish_and_score(checkpoint)
    topic.folder.create()
    assert publish_and_score(checkpoint) == []
    assert publish_and_score(checkpoint, make_message(1, "a", item(1.0))) == ["1.0"]
    assert publish_and_score(checkpoint) == ["1.0"]
    assert publish_and_score(checkpoint, make_message(2, "a", item(2.0))) == [
        "1.0",
        "2.0",
    ]
    assert publish_and_score(None) == ["1.0", "2.0", "3.0"]


def test_stage_retries_do_not_duplicate_rows(feed, topic, folder, table, monkeypatch):
    monkeypatch.setattr(topic, "publish", fail_after(topic.publish, 1))
    monkeypatch.setattr(JdbcScoreTable, "append", fail_after(JdbcScoreTable.append, 1))
    daily_run(feed, topic, table, folder, full_history=True, retry_delay=0)
    assert collect_stored_scores(table) == EXPECTED_STORED_SCORES


def test_retries_fetch_when_feed_is_unavailable(
    feed_file, topic, folder, table, monkeypatch
):
    valid_page = feed_file.read_text()
    # Simulate an outage with a synthetic error page.
    feed_file.write_text("<html>try later</html>")
    monkeypatch.setattr(
        "tillrank.jobs.daily_run.sleep", lambda _: feed_file.write_text(valid_page)
    )
    daily_run([feed_file.as_uri()], topic, table, folder)
    assert collect_stored_scores(table) == EXPECTED_STORED_SCORES
    rejected_df = AppendTable(folder / "rejected", REJECTED_RESPONSES_SCHEMA).read()
    assert collect_sorted_rows(rejected_df, "verdict") == [("not_json",)]


def test_skips_scoring_when_publishing_fails_twice(
    feed, topic, folder, table, monkeypatch
):
    table.create()
    monkeypatch.setattr(topic, "publish", fail_after(topic.publish, 2))
    with pytest.raises(ConnectionError):
        daily_run(feed, topic, table, folder, retry_delay=0)
    assert collect_stored_scores(table) == []


def test_raises_when_scoring_fails_twice(feed, topic, folder, table, monkeypatch):
    monkeypatch.setattr(JdbcScoreTable, "append", fail_after(JdbcScoreTable.append, 2))
    with pytest.raises(StreamingQueryException, match="made to fail"):
        daily_run(feed, topic, table, folder, retry_delay=0)


def test_daily_command_scores_feed_url_into_database_idempotently(
    spark, feed_file, tmp_path
):
    with embedded_database(spark, "daily") as jdbc_url:
        location_args = [
            "--topic",
            str(tmp_path / "topic"),
            "--folder",
            str(tmp_path),
            "--database",
            jdbc_url,
        ]
        for _ in range(2):
            main(
                [
                    "daily",
                    "--url",
                    feed_file.as_uri(),
                    "--run-id",
                    "2024-08-26",
                    *location_args,
                ]
            )
        assert (
            collect_stored_scores(JdbcScoreTable(spark, jdbc_url))
            == EXPECTED_STORED_SCORES
        )


def test_publish_and_score_run_as_separate_commands(feed_file, folder):
    location_args = ["--topic", (folder / "topic").path, "--folder", folder.path]
    main(["publish", "--url", feed_file.as_uri(), *location_args])
    main(
        [
            "score",
            *location_args,
            "--database",
            folder.path,
            "--date-format",
            "M/d/yyyy",
        ]
    )
    table = FolderScoreTable(folder / "rfm_scores")
    assert collect_stored_scores(table) == [("7", "0.13", "411"), ("a", "9.0", "213")]


def test_streaming_jobs_in_shared_folder_use_separate_checkpoints(
    feed_file, topic, folder
):
    location_args = ["--topic", topic.folder.path, "--folder", folder.path]
    main(["publish", "--url", feed_file.as_uri(), *location_args])
    for job in ("archive", "quarantine"):
        main(["stream", job, *location_args])
    assert Archiver(topic, folder / "archive").archive.read().count() == len(RECORDS)
    quarantined_df = Quarantine(topic, folder / "quarantine").faulty.read()
    assert collect_sorted_rows(quarantined_df, "msg_key", "reason") == [
        (b"2", "bad_date")
    ]


def test_files_are_scored_without_rounding(spark, feed_file, tmp_path):
    main(["score-files", str(feed_file.parent), "--output", str(tmp_path / "scores")])
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert collect_sorted_rows(scores_df, "customer_id", "total_price") == [
        ("7", 0.125),
        ("a", 9.0),
    ]


def test_query_command_runs_plan_by_name(data_dirs, capsys):
    main(["query", "metric_quartiles", str(data_dirs["small"])])
    assert "days_diff" in capsys.readouterr().out


def test_cleaning_quarantines_invalid_purchases_with_reason(spark, folder):
    valid_fields = ("08/01/2024", [item(1.0), item(None)])
    purchases = [
        (1, "a", *valid_fields),
        (1, " a ", *valid_fields),
        (None, "a", *valid_fields),
        (None, "a", *valid_fields),
    ]
    purchases += [(2, " ", *valid_fields), (3, "a", "8/1/2024", [item(1.0)])]
    purchases += [
        (4, "a", "08/27/2024", [item(1.0)]),
        (5, "a", "08/01/2024", [item(None)]),
    ]
    scores_df = clean_and_score_purchases(
        create_df(spark, purchases, PURCHASES_SCHEMA), folder
    )
    assert collect_sorted_rows(
        scores_df, "customer_id", "frequency", "total_price"
    ) == [("a", 3, 3.0)]
    quarantined_df = AppendTable(folder, REJECTED_PURCHASES_SCHEMA).read()
    assert collect_sorted_rows(
        quarantined_df, "transaction_id", "reason", "product"
    ) == [
        (2, "no_customer", valid_fields[1]),
        (3, "bad_date", [item(1.0)]),
        (4, "future_date", [item(1.0)]),
        (5, "no_amount", [item(None)]),
    ]


def test_snapshot_rerun_preserves_other_snapshots(spark, folder):
    january, february = month_ends = get_previous_month_ends(date(2024, 3, 31), 2)
    assert month_ends == [date(2024, 1, 31), date(2024, 2, 29)]
    write_snapshots(
        create_df(spark, [(1, "a", "01/31/2024", [None])], PURCHASES_SCHEMA),
        month_ends,
        folder,
    )
    corrected_df = create_df(spark, [(1, "b", "01/31/2024", [None])], PURCHASES_SCHEMA)
    snapshots_df = write_snapshots(corrected_df, [february], folder)
    assert collect_sorted_rows(snapshots_df, "as_of", "customer_id") == [
        (january, "a"),
        (february, "b"),
    ]


def test_score_merge_is_idempotent(spark, folder):
    def create_scores_df(**scores_by_customer):
        rows = [
            (customer_id, None, None, *map(int, rfm_score), rfm_score)
            for customer_id, rfm_score in scores_by_customer.items()
        ]
        return create_df(spark, rows, SCORES_SCHEMA)

    current_scores = CurrentScores(folder)
    current_scores.merge(create_scores_df(a="111", b="222", c="333"))
    for _ in range(2):
        current_scores.merge(create_scores_df(b="222", c="444", d="123"), "tuesday")
        assert collect_sorted_rows(
            current_scores.read(),
            "customer_id",
            "rfm_score",
            "previous_score",
            "outcome",
        ) == [
            ("a", "111", "111", "kept"),
            ("b", "222", "222", "refreshed"),
            ("c", "444", "333", "changed"),
            ("d", "123", None, "inserted"),
        ]
