"""Streaming jobs that validate, ingest, deduplicate, archive and upsert topic messages."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import format_year_month
from tillrank.operators.archive import to_archive_rows
from tillrank.operators.joins import lookup_join, filter_new_keys
from tillrank.operators.messages import (
    message_line_table,
    parse_messages,
    with_rejection_reason,
)
from tillrank.rules import DATE_FORMAT
from tillrank.schemas import (
    BASKET_TYPE,
    MESSAGE_FIELDS,
    RAW_ARCHIVE_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillrank.sinks.tables import AppendTable, CommittedWrite, SnapshotTable
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, materialize
from tillrank.streaming.job import Batch, TopicJob

KEYED_PURCHASES_SCHEMA = f"transaction_key string, customer_id string, purchase_date string, product {BASKET_TYPE}"
LINE_ITEMS_SCHEMA = (
    "msg_offset bigint, item_no int, name string, price double, quantity int, customer_id string, "
    "purchase_date timestamp, amount double, purchase_month string"
)


class Quarantine(TopicJob):
    """Writes valid messages to a typed table and quarantines the rest, raw, with a reason."""

    @cached_property
    def sound(self) -> AppendTable:
        schema = f"msg_offset bigint, published_at timestamp, purchase_day date, {KEYED_PURCHASES_SCHEMA}"
        return AppendTable(self.folder / "sound", schema)

    @cached_property
    def faulty(self) -> AppendTable:
        return AppendTable(
            self.folder / "faulty", f"{TOPIC_MESSAGES_SCHEMA}, reason string"
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        validated_df = with_rejection_reason(
            parse_messages(messages_df), self.rules.date_format
        )
        return validated_df.withColumn(
            "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
        )

    def store(self, batch: Batch) -> None:
        validated_df = batch.rows.persist()
        try:
            self.sound.append(validated_df.filter(F.isnull("reason")), batch.write_id)
            self.faulty.append(
                validated_df.filter(F.isnotnull("reason")), batch.write_id
            )
        finally:
            validated_df.unpersist()


def ingest_line_items(
    topic: Topic, checkpoint: Folder, table: Folder, date_format: str = DATE_FORMAT
) -> None:
    """Append line items from new messages to a table partitioned by purchase month, then stop.

    Spark's file sink records each committed batch's files in a metadata log that readers follow, so
    batch retries do not produce duplicates. Rows are rebalanced by month first to keep every task
    from writing a file for every month; adaptive query execution splits the large months.
    """
    month = F.coalesce(format_year_month(F.col("purchase_day")), F.lit("undated"))
    line_items_df = message_line_table(
        topic.stream(), date_format, purchase_month=month
    )
    query = (
        line_items_df.hint("rebalance", "purchase_month")
        .writeStream.partitionBy("purchase_month")
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start(table.path, format="parquet")
    )
    query.awaitTermination()


def read_ingested_line_items(table: Folder) -> DataFrame:
    """Read the table written by :func:`ingest_line_items`. It is empty before the first run."""
    paths = [table.path] if table.exists() else []
    return table.spark.read.schema(LINE_ITEMS_SCHEMA).parquet(*paths)


class DeduplicationJob(TopicJob):
    """Deduplicates parseable messages and forwards them to a target topic.

    A message is a duplicate if an earlier message had the same key and the same value bytes.
    Updated messages and those without a key are always forwarded.

    Spark's streaming ``dropDuplicates`` would send all copies of a message to one task. This job
    pre-aggregates them before the shuffle and uses a fingerprint table to deduplicate across runs.
    """

    def __init__(self, topic: Topic, folder: Folder, target: Topic) -> None:
        super().__init__(topic, folder)
        self.target = target
        self.seen = AppendTable(folder / "seen", "fingerprint binary")

    def transform(self, messages_df: DataFrame) -> DataFrame:
        has_key = F.col("transaction_key").isNotNull()
        fingerprint = F.when(has_key, _hash_columns("msg_key", "msg_value")).otherwise(
            F.col("msg_offset").cast("string").cast("binary")
        )
        readable_df = parse_messages(messages_df).filter("readable")
        return readable_df.select(
            F.struct(*messages_df.columns).alias("message"),
            fingerprint.alias("fingerprint"),
            has_key.alias("has_key"),
        )

    def store(self, batch: Batch) -> None:
        if self.seen.holds(batch.write_id):
            return
        deduplicated_df = batch.rows.groupBy("fingerprint", "has_key").agg(
            F.min_by("message", "message.msg_offset").alias("message")
        )
        new_df = filter_new_keys(
            materialize(deduplicated_df, "messages"), self.seen.read(), "fingerprint"
        )
        self.target.publish(new_df.select("message.*"), batch.write_id)
        self.seen.append(new_df.filter("has_key"), batch.write_id)


class Archiver(TopicJob):
    """Appends new records to the raw archive, deduplicated by basket, customer and date."""

    @cached_property
    def archive(self) -> AppendTable:
        schema = f"{RAW_ARCHIVE_SCHEMA}, from_topic boolean, fingerprint binary"
        return AppendTable(self.folder / "archive", schema)

    def take_over(self, archive_df: DataFrame) -> None:
        """Bootstrap the table from an existing archive."""
        self.archive.start_from(self._keyed(archive_df, from_topic=False))

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return to_archive_rows(parse_messages(messages_df))

    def store(self, batch: Batch) -> None:
        records_df = materialize(self._keyed(batch.rows, from_topic=True), "records")
        self.archive.append(
            filter_new_keys(records_df, self.archive.read(), "fingerprint"),
            batch.write_id,
        )

    @staticmethod
    def _keyed(df: DataFrame, from_topic: bool) -> DataFrame:
        # The fingerprint lets a merge read 32 bytes per archived row instead of the whole basket.
        metadata_cols = {
            "from_topic": F.lit(from_topic),
            "fingerprint": _hash_columns(*MESSAGE_FIELDS),
        }
        return df.distinct().withColumns(metadata_cols)


class PurchaseUpserts(TopicJob):
    """Applies the topic's inserts, updates and deletes to the purchase history (merge-on-read).

    Updates are scattered across the history, so rewriting its files would cost a full pass per
    batch. Instead, each batch appends only its changes, :meth:`purchases` merges them at read time,
    and :meth:`compact` merges them into the history when a full rewrite is worthwhile.
    """

    @cached_property
    def history(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "history", KEYED_PURCHASES_SCHEMA)

    @cached_property
    def changes(self) -> AppendTable:
        schema = f"{KEYED_PURCHASES_SCHEMA}, msg_offset bigint, deleted boolean"
        return AppendTable(self.folder / "changes", schema)

    def take_over(self, purchases_df: DataFrame) -> None:
        """Bootstrap the history from existing typed purchases."""
        key = F.col("transaction_id").cast("string")
        self.history.start_from(purchases_df.withColumn("transaction_key", key))

    def transform(self, messages_df: DataFrame) -> DataFrame:
        is_tombstone = F.col("msg_value").isNull()
        return (
            parse_messages(messages_df)
            .filter(
                F.col("transaction_key").isNotNull()
                & (F.col("readable") | is_tombstone)
            )
            .select(
                "transaction_key",
                *MESSAGE_FIELDS,
                "msg_offset",
                is_tombstone.alias("deleted"),
            )
        )

    def store(self, batch: Batch) -> None:
        self.changes.append(_get_latest_changes(batch.rows), batch.write_id)

    def purchases(self) -> DataFrame:
        """Return the current purchases. ``origin`` marks each row as kept, updated or inserted."""
        return self._merged(self._pending())

    def compact(self) -> None:
        """Merge pending changes into the history. Every row's ``origin`` then becomes ``kept``."""
        if pending_commits := self._pending():
            self.history.replace(
                self._merged(pending_commits), pending_commits[-1].write_id
            )

    def _pending(self) -> list[CommittedWrite]:
        """Return the uncompacted commits. A compaction reuses the write ID of its last batch."""
        compaction_ids = {commit.write_id for commit in self.history.parts()}
        commits = self.changes.parts()
        last_compacted = max(
            (commit.number for commit in commits if commit.write_id in compaction_ids),
            default=0,
        )
        return [commit for commit in commits if commit.number > last_compacted]

    def _merged(self, pending_commits: list[CommittedWrite]) -> DataFrame:
        history_df = self.history.read()
        changes_df = self.changes.read_parts(pending_commits)
        if len(pending_commits) > 1:
            changes_df = materialize(_get_latest_changes(changes_df), "changes")
        join_key = "transaction_key"
        matched_keys_df = lookup_join(
            history_df.select(join_key),
            changes_df.select(join_key),
            join_key,
            "left_semi",
        )
        matched_keys_df = materialize(matched_keys_df.distinct(), "keys")
        unchanged_df = lookup_join(history_df, matched_keys_df, join_key, "left_anti")
        upserts_df = (
            changes_df.filter(~F.col("deleted"))
            .join(
                matched_keys_df.withColumn("origin", F.lit("updated")), join_key, "left"
            )
            .fillna({"origin": "inserted"})
            .select(*history_df.columns, "origin")
        )
        return unchanged_df.withColumn("origin", F.lit("kept")).unionByName(upserts_df)


def _get_latest_changes(changes_df: DataFrame) -> DataFrame:
    latest_change = F.max_by(F.struct(*changes_df.columns), "msg_offset")
    return (
        changes_df.groupBy("transaction_key")
        .agg(latest_change.alias("last"))
        .select("last.*")
    )


def _hash_columns(*columns: str) -> Column:
    """Hash string or binary columns with SHA-256, length-prefixing each to avoid ambiguity."""
    hash_inputs = []
    for name in columns:
        length_prefix = F.concat(F.octet_length(name).cast("string"), F.lit(":"))
        hash_inputs += [length_prefix.cast("binary"), F.col(name).cast("binary")]
    return F.unhex(F.sha2(F.concat(*hash_inputs), 256))
