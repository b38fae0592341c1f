"""Daily job that runs the producer and then the consumer in one Spark application."""

import logging
from collections.abc import Callable
from time import sleep

from tillrank.jobs.consumer import score_topic
from tillrank.jobs.producer import Feed, publish_feed
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.sinks.score_table import ScoreTable
from tillrank.sinks.tables import resolve_write_id
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, new_scratch_folder

logger = logging.getLogger(__name__)

# Delay before retrying a failed stage.
RETRY_DELAY_SECONDS = 80.0


def daily_run(
    feed: Feed,
    topic: Topic,
    table: ScoreTable,
    folder: Folder,
    rules: ScoringRules = DEFAULT_RULES,
    *,
    full_history: bool = False,
    run_id: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Publish the feed and, on success, score the topic and write the scores to the table.

    A failed stage is retried once.

    Args:
        folder: Base folder for the ``checkpoint``, the ``rejected`` responses and the quarantined
            scores (``set_aside``).
        full_history: Score all retained messages instead of only those since the last run.
        run_id: Idempotency key that prevents duplicate writes to a folder-backed topic if a
            scheduler restarts the whole run.
    """
    write_id = resolve_write_id(run_id)
    checkpoint = (
        new_scratch_folder(topic.spark, "run") if full_history else folder
    ) / "checkpoint"
    stages = {
        "publishing": lambda: publish_feed(feed, topic, folder / "rejected", write_id),
        "scoring": lambda: score_topic(
            topic, checkpoint, table, folder / "set_aside", rules
        ),
    }
    for name, stage in stages.items():
        _run_with_retry(name, stage, retry_delay)


def _run_with_retry(name: str, stage: Callable[[], None], delay: float) -> None:
    try:
        stage()
    except Exception:
        logger.exception("%s failed; trying once more in %g seconds", name, delay)
        sleep(delay)
        stage()
