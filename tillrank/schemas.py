"""Schema definitions as Spark DDL strings."""

BASKET_TYPE = "array<struct<name: string, price: double, quantity: int>>"

MESSAGE_SCHEMA = f"customer_id string, purchase_date string, product {BASKET_TYPE}"
PURCHASES_SCHEMA = f"transaction_id bigint, {MESSAGE_SCHEMA}"

# All-string variants of the schemas above, for inconsistently typed JSON: producers write ids as
# numbers or strings, and baskets as arrays, single objects or JSON strings containing either.
MESSAGE_FIELDS = ("customer_id", "purchase_date", "product")
RAW_MESSAGE_SCHEMA = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
RAW_RECORD_SCHEMA = f"transaction_id string, {RAW_MESSAGE_SCHEMA}"

FEED_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, url string, http_status int, body string"
)

TOPIC_MESSAGES_SCHEMA = (
    "msg_offset bigint, published_at timestamp, msg_key binary, msg_value binary"
)

EXPORT_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

RAW_ARCHIVE_SCHEMA = "product string, customer_id string, purchase_date string"

# Types for a single line item amount and for a sum of any number of amounts.
AMOUNT_TYPE = "decimal(28, 2)"
SPEND_TYPE = "decimal(38, 2)"
# An exact decimal sum, paired with a floating-point sum of the amounts that overflow the decimal.
MONEY_TYPE = f"struct<exact: {SPEND_TYPE}, excess: double>"

CUSTOMER_TOTALS_SCHEMA = (
    f"customer_id string, last_day date, frequency bigint, spend {MONEY_TYPE}"
)

SCORE_TYPES = {
    "customer_id": "string",
    "purchase_date": "timestamp",
    "total_price": "double",
    "recency_score": "int",
    "frequency_score": "int",
    "monetary_score": "int",
    "rfm_score": "string",
}
SCORE_COLUMNS = tuple(SCORE_TYPES)
SCORES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SCORE_TYPES.items()
)

# The SQL score table: a row id followed by the score columns as length-limited strings.
STORED_SCORES_SCHEMA = "transaction_id bigint, " + ", ".join(
    f"{name} string" for name in SCORE_COLUMNS
)
STORED_COLUMN_WIDTH = 255
