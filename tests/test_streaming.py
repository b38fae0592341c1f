"""Tests for streaming jobs across batches, restarts and crashes. All messages are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_df,
    item,
    make_message,
    make_raw_message,
    collect_sorted_rows,
)
from tillrank.schemas import (
    PURCHASES_SCHEMA,
    STORED_SCORES_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillrank.session import session_settings
from tillrank.sources.topics import FolderTopic
from tillrank.storage import Folder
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
from tillrank.streaming.scoring import BackfilledTotalsJob, BatchScores, ScoreChanges
from tillrank.streaming.signals import ScoreTaggingJob, SpendAlertsJob

MONDAY_MESSAGES = [
    make_message(1, "a", item(60.0), day=19),
    make_message(2, "b", item(10.0), item(10.0), day=19),
    make_raw_message(3, b"{cut", day=19),
]
TUESDAY_MESSAGES = [
    make_message(4, "a", item(60.0), key=1),
    make_message(5, "c", item(500.0), bought="08/20/2024"),
    make_raw_message(6, None, key=2),
]


def publish_messages(topic, messages) -> None:
    topic.publish(create_df(topic.spark, messages, TOPIC_MESSAGES_SCHEMA))


@pytest.fixture
def run_with_crashes(topic, monkeypatch):
    """Return a runner that processes two batches, crashing and restarting the job after each write."""
    original_move_to = Folder.move_to

    def move_and_crash(source, target):
        original_move_to(source, target)
        raise ConnectionError("made to fail")

    def run(job_factory):
        for batch in (MONDAY_MESSAGES, TUESDAY_MESSAGES):
            publish_messages(topic, batch)
            crash_count = 0
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "move_to", move_and_crash)
                while True:
                    try:
                        job_factory().run()
                        break
                    except StreamingQueryException as exc:
                        crash_count += 1
                        assert "made to fail" in str(exc) and crash_count < 5
            assert crash_count
        return job_factory()

    return run


def test_batches_are_scored_independently_and_written_exactly_once(
    topic, folder, run_with_crashes
):
    job = run_with_crashes(lambda: BatchScores(topic, folder))
    assert collect_sorted_rows(
        job.scores.read(), "batch_day", "customer_id", "rfm_score"
    ) == [
        (date(2024, 8, 19), "a", "413"),
        (date(2024, 8, 19), "b", "431"),
        (date(2024, 8, 20), "a", "211"),
        (date(2024, 8, 20), "c", "413"),
    ]


def test_totals_snapshot_and_change_log_stay_consistent(
    topic, folder, run_with_crashes
):
    job = run_with_crashes(lambda: ScoreChanges(topic, folder))
    assert collect_sorted_rows(
        job.snapshot.read(), "customer_id", "frequency", "total_price"
    ) == [
        ("a", 2, 120.0),
        ("b", 2, 20.0),
        ("c", 1, 500.0),
    ]
    assert collect_sorted_rows(job.changes.read()) == [
        (date(2024, 8, 19), "a", None, "413", True),
        (date(2024, 8, 19), "b", None, "431", True),
        (date(2024, 8, 20), "a", "413", "322", True),
        (date(2024, 8, 20), "b", "431", "321", False),
        (date(2024, 8, 20), "c", None, "413", True),
    ]


def test_messages_are_routed_exactly_once_to_valid_or_quarantine_table(
    topic, folder, run_with_crashes
):
    job = run_with_crashes(lambda: Quarantine(topic, folder))
    assert collect_sorted_rows(job.sound.read(), "msg_offset") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    parsed_rows = collect_sorted_rows(job.sound.read(), "purchase_day", "product")
    assert parsed_rows[-1] == (date(2024, 8, 20), [item(500.0)])
    assert collect_sorted_rows(
        job.faulty.read(), "msg_offset", "msg_value", "reason"
    ) == [
        (3, b"{cut", "unreadable"),
        (6, None, "no_value"),
    ]


def test_redelivered_messages_are_deduplicated_across_runs(
    topic, folder, run_with_crashes
):
    target_topic = FolderTopic(folder / "target")
    run_with_crashes(lambda: DeduplicationJob(topic, folder, target_topic))
    assert collect_sorted_rows(target_topic.read()) == [
        MONDAY_MESSAGES[0],
        MONDAY_MESSAGES[1],
        TUESDAY_MESSAGES[1],
    ]


def test_archiving_is_idempotent_on_replay(topic, folder, run_with_crashes):
    job = run_with_crashes(lambda: Archiver(topic, folder))
    job.run(folder / "another checkpoint")
    assert collect_sorted_rows(job.archive.read(), "customer_id") == [
        ("None",),
        ("a",),
        ("b",),
        ("c",),
    ]


def test_late_arriving_purchases_update_past_daily_revenue(
    topic, folder, run_with_crashes
):
    job = run_with_crashes(lambda: DailyRevenue(topic, folder))
    assert collect_sorted_rows(job.figures.read()) == [
        (date(2024, 8, 1), 3, 4, 140.0, 3, 19),
        (date(2024, 8, 20), 1, 1, 500.0, 0, 0),
    ]


def test_late_message_is_counted_in_all_four_sliding_windows(topic, folder):
    job = IngestWindows(topic, folder)
    for batch in ([*MONDAY_MESSAGES[:2], *TUESDAY_MESSAGES], MONDAY_MESSAGES[2:]):
        publish_messages(topic, batch)
        job.run()
    metrics = collect_sorted_rows(
        job.figures.read(), "messages", "unreadable", "revenue"
    )
    assert metrics == [(3, 1, 80.0)] * 4 + [(3, 1, 560.0)] * 4


def test_purchases_are_tagged_with_latest_valid_rfm_score(
    spark, topic, folder, run_with_crashes
):
    stored_scores = [
        (1, "a", "2024-07-01 00:00:00", "5.0", "4", "4", "4", "444"),
        (2, "a", "2024-07-22 00:00:00", "5.0", "1", "2", "3", "123"),
        (3, "a", "2024-07-30 00:00:00", "5.0", "1", "2", "3", "edited"),
    ]
    job = run_with_crashes(
        lambda: ScoreTaggingJob(
            topic, folder, create_df(spark, stored_scores, STORED_SCORES_SCHEMA)
        )
    )
    assert collect_sorted_rows(job.tagged.read()) == [
        (1, "a", 60.0, "123", 10, True),
        (2, "b", 20.0, None, None, False),
        (4, "a", 60.0, "123", 10, True),
        (5, "c", 500.0, None, None, False),
    ]


def test_spend_alert_fires_only_on_first_threshold_crossing(
    topic, folder, run_with_crashes
):
    job = run_with_crashes(lambda: SpendAlertsJob(topic, folder, 100.0))
    refund_then_purchase = [
        make_message(7, "a", item(-90.0)),
        make_message(8, "a", item(200.0)),
    ]
    threshold_crossing_purchases = [
        make_message(9, "b", item(80.0)),
        make_message(10, "b", item(0.01)),
    ]
    publish_messages(
        topic,
        [
            *refund_then_purchase,
            *threshold_crossing_purchases,
            make_message(11, "b", item(-50.0)),
        ],
    )
    job.run()
    assert collect_sorted_rows(job.alerts.read().drop("published_at")) == [
        ("a", 4, 120.0, 2),
        ("b", 10, 100.01, 3),
        ("c", 5, 500.0, 1),
    ]


def test_heavy_hitter_counts_survive_crashes(topic, folder, run_with_crashes):
    job = run_with_crashes(lambda: HeavyHittersJob(topic, folder))
    assert collect_sorted_rows(job.report()) == [("a", 2, 5), ("b", 2, 5), ("c", 1, 5)]


def test_heavy_hitter_is_detected_across_batches_with_bounded_state(topic, folder):
    job = HeavyHittersJob(topic, folder, report_share=0.1, ignore_share=0.05)
    for batch_id in range(3):
        customers = ["steady"] * 12 + [f"guest {batch_id} {n // 2}" for n in range(108)]
        publish_messages(
            topic,
            [
                make_message(1000 * batch_id + n, customer_id, item(1.0))
                for n, customer_id in enumerate(customers)
            ],
        )
        job.run()
        assert job.summary.read().count() <= job.counters + 1 < len(set(customers))
    [(customer, estimated_count, total_lines)] = collect_sorted_rows(job.report())
    assert (customer, total_lines) == ("steady", 360)
    assert 36 - 0.05 * 360 <= estimated_count <= 36


def test_upsert_results_are_unchanged_by_compaction(
    spark, topic, folder, run_with_crashes
):
    history_rows = [
        (transaction_id, "old", None, []) for transaction_id in (1, 1, 2)
    ] + [(None, "x", None, [])]
    PurchaseUpserts(topic, folder).take_over(
        create_df(spark, history_rows, PURCHASES_SCHEMA)
    )
    job = run_with_crashes(lambda: PurchaseUpserts(topic, folder))
    columns = ("transaction_key", "customer_id", "origin")
    expected = [(None, "x", "kept"), ("1", "a", "updated"), ("5", "c", "inserted")]
    assert collect_sorted_rows(job.purchases(), *columns) == expected

    rows_before_compaction = collect_sorted_rows(job.purchases().drop("origin"))
    job.compact()
    assert collect_sorted_rows(job.history.read()) == rows_before_compaction

    tombstone = make_raw_message(7, None, key=5)
    malformed_message = make_raw_message(9, b"{", key=1)
    publish_messages(
        topic, [tombstone, make_message(8, "back", key=2), malformed_message]
    )
    job.run()
    expected = [(None, "x", "kept"), ("1", "a", "kept"), ("2", "back", "inserted")]
    assert collect_sorted_rows(job.purchases(), *columns) == expected


def test_backfilled_purchases_are_not_double_counted(
    spark, topic, folder, run_with_crashes
):
    history_df = create_df(
        spark, [(1, "a", "08/10/2024", [item(1.0)])], PURCHASES_SCHEMA
    )
    BackfilledTotalsJob(topic, folder).backfill(history_df)
    job = run_with_crashes(lambda: BackfilledTotalsJob(topic, folder))
    job.backfill(history_df)
    totals = collect_sorted_rows(
        job.current_scores(), "customer_id", "frequency", "total_price"
    )
    assert totals == [("a", 1, 1.0), ("b", 2, 20.0), ("c", 1, 500.0)]


def test_line_items_are_not_duplicated_when_checkpoint_commit_is_missing(
    topic, folder, tmp_path
):
    publish_messages(topic, MONDAY_MESSAGES)
    ingest_line_items(topic, folder / "checkpoint", folder / "lines")
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    publish_messages(topic, [*TUESDAY_MESSAGES, make_message(7, "d", None, bought="?")])
    ingest_line_items(topic, folder / "checkpoint", folder / "lines")

    assert (folder / "lines").names() == [
        "purchase_month=2024-08",
        "purchase_month=undated",
    ]
    ingested_rows = collect_sorted_rows(
        read_ingested_line_items(folder / "lines"), "msg_offset", "item_no"
    )
    assert ingested_rows == [(1, 1), (2, 1), (2, 2), (4, 1), (5, 1), (7, 1)]


def test_ingest_writes_small_partition_to_one_file_and_splits_large_partition(
    spark, topic, folder
):
    for start_offset in range(0, 4000, 1000):
        recent_messages = [
            make_message(start_offset + n, f"c{n}", item(n / 7)) for n in range(1, 1000)
        ]
        publish_messages(
            topic,
            [
                make_message(start_offset, "late", item(1.0), bought="01/01/2024"),
                *recent_messages,
            ],
        )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        ingest_line_items(topic, folder / "checkpoint", folder / "lines")

    assert len((folder / "lines" / "purchase_month=2024-01").names()) == 1
    assert len((folder / "lines" / "purchase_month=2024-08").names()) > 1
    assert read_ingested_line_items(folder / "lines").count() == 4000


def test_run_until_crash_writes_batch_without_checkpoint_commit(topic, folder):
    job = BatchScores(topic, folder)
    publish_messages(topic, MONDAY_MESSAGES)
    run_until_crash(job)
    assert (job.scores.read().count(), (job.checkpoint / "commits").names()) == (2, [])
    publish_messages(topic, TUESDAY_MESSAGES)
    job.run()
    assert (job.scores.read().count(), (job.checkpoint / "commits").names()) == (
        4,
        ["0", "1"],
    )


def test_run_until_crash_propagates_unexpected_errors(topic, folder):
    job = BatchScores(topic, folder)
    job.store = lambda batch: 1 / 0
    publish_messages(topic, MONDAY_MESSAGES)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_until_crash(job)
