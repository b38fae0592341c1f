"""Serialization and parsing of purchases as keyed messages.

The message key is the UTF-8 transaction id. The value is the rest of the purchase as a UTF-8 JSON
object, or null (a tombstone) to delete the transaction. Malformed messages never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.dates import midnight_utc
from tillrank.functions.json_text import (
    to_compact_json,
    prevent_inlining,
    parse_purchase,
    try_decode_utf8,
)
from tillrank.functions.money import money_to_double, item_amounts
from tillrank.operators.lines import explode_line_items, with_purchase_day
from tillrank.rules import DATE_FORMAT

# Written in place of null by producers that stringify every value.
NULL_SENTINEL = "None"


def encode_messages(
    records: DataFrame, key_column: str = "transaction_id"
) -> DataFrame:
    """Serialize each record to binary ``msg_key`` and ``msg_value``. A null id gives a null key."""
    if key_column not in records.columns:
        raise ValueError(f"no key column {key_column!r} among {records.columns}")
    payload = F.struct("*").dropFields(key_column)
    return records.select(
        F.col(key_column).cast("string").cast("binary").alias("msg_key"),
        to_compact_json(payload).cast("binary").alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``msg_key`` and ``msg_value`` to strings. Invalid UTF-8 becomes null."""
    return messages.withColumns(
        {name: try_decode_utf8(F.col(name)) for name in ("msg_key", "msg_value")}
    )


def transaction_key() -> Column:
    """Return the transaction id in ``msg_key`` as a string, or null if it is missing."""
    return F.nullif(try_decode_utf8(F.col("msg_key")), F.lit(NULL_SENTINEL))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and add its purchase fields as columns.

    The new columns are ``transaction_key``, ``readable`` (whether the value is a JSON object),
    ``customer_id`` and ``purchase_date`` as raw strings, and the typed basket ``product``. The
    last three are null when ``readable`` is false.
    """
    purchase = prevent_inlining(parse_purchase(try_decode_utf8(F.col("msg_value"))))
    return messages.withColumn("purchase", purchase).select(
        *messages.columns,
        transaction_key().alias("transaction_key"),
        F.isnotnull("purchase").alias("readable"),
        "purchase.*",
    )


def message_lines(
    messages: DataFrame, date_format: str = DATE_FORMAT, *, names: bool = False
) -> DataFrame:
    """Explode messages into line items. Redelivered messages are not deduplicated by key."""
    return explode_line_items(parse_messages(messages), date_format, names=names)


def message_line_table(
    messages: DataFrame, date_format: str = DATE_FORMAT, **extra_columns: Column
) -> DataFrame:
    """Return message line items in the shared output schema, plus any ``extra_columns``."""
    return message_lines(messages, date_format, names=True).select(
        "msg_offset",
        "item_no",
        "name",
        "price",
        "quantity",
        "customer_id",
        midnight_utc("purchase_day").alias("purchase_date"),
        money_to_double("amount").alias("amount"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def with_rejection_reason(
    parsed: DataFrame, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Add ``reason``: the first validation failure that would lose data in scoring, or null."""
    reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(~F.col("readable"), "unreadable")
        .when(F.nullif(F.col("customer_id"), F.lit("")).isNull(), "no_customer")
        .when(F.col("purchase_day").isNull(), "bad_date")
        .when(F.col("product").isNull(), "no_basket")
        .when(F.array_size("product") == 0, "empty_basket")
        .when(F.exists(item_amounts(F.col("product")), F.isnull), "bad_item")
    )
    return with_purchase_day(parsed, date_format).withColumn("reason", reason)
