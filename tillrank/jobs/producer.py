"""Producer job that publishes the JSON feed or the purchase history to the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from tillrank.operators.feed import ACCEPTED, with_messages
from tillrank.operators.messages import encode_messages
from tillrank.schemas import FEED_RESPONSES_SCHEMA
from tillrank.session import session_settings
from tillrank.sinks.tables import AppendTable
from tillrank.sources.feed import fetch_responses
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, materialize, temporary_scratch

REJECTED_RESPONSES_SCHEMA = f"{FEED_RESPONSES_SCHEMA}, verdict string"

# Either URLs to fetch or a DataFrame of previously recorded responses.
Feed = Sequence[str] | DataFrame


class FeedUnavailableError(Exception):
    """Raised when no feed URL returns a valid response."""


def publish_feed(
    feed: Feed, topic: Topic, rejected_folder: Folder, write_id: str | None = None
) -> None:
    """Publish each record in the feed's valid responses as a message keyed by transaction id.

    Each response is validated in full before any of its records are written. Invalid responses are
    not published; they are appended with their ``verdict`` to the table in ``rejected_folder``.

    Raises:
        FeedUnavailableError: If URLs were fetched and all of them failed. The caller can retry.
    """
    is_recorded = isinstance(feed, DataFrame)
    responses_df = feed if is_recorded else fetch_responses(topic.spark, feed)
    with temporary_scratch(topic.spark):
        with session_settings(responses_df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
            validated_df = materialize(with_messages(responses_df), "checked-responses")
        is_accepted = F.col("verdict").isin(*ACCEPTED)
        accepted_df = validated_df.filter(is_accepted)
        rejected_df = validated_df.filter(~is_accepted)
        # Omit the write id for live fetches: a retry gets new responses that must also be stored.
        AppendTable(rejected_folder, REJECTED_RESPONSES_SCHEMA).append(
            rejected_df, write_id if is_recorded else None
        )
        if not is_recorded and accepted_df.isEmpty():
            raise FeedUnavailableError(
                f"no usable response; see {rejected_folder.path}"
            )
        topic.publish(accepted_df.select(F.inline("messages")), write_id)


def publish_records(
    records_df: DataFrame,
    topic: Topic,
    key_column: str = "transaction_id",
    write_id: str | None = None,
) -> None:
    """Publish typed records, for instance to backfill a topic from the purchase history.

    Raises:
        ValueError: If the key column is missing. Raised before anything is written.
    """
    topic.publish(encode_messages(records_df, key_column), write_id)
