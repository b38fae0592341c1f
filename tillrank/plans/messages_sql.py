"""DuckDB SQL reference queries for :mod:`tillrank.plans.messages`."""

from tillrank.plans.inputs_sql import (
    FEED_RECORDS,
    MESSAGE_LINES,
    MESSAGES,
    NUMBER_TYPES,
    RESPONSES,
    basket_total,
    line_items_sql,
    record_id,
    scores_sql,
)

FEED_TRANSACTIONS = f"""
    SELECT response_id, {record_id("record")} AS transaction_id, customer_id, purchase_date,
           len(product)::INTEGER AS item_count, {basket_total("product")}::DOUBLE AS basket_total
    FROM {FEED_RECORDS}
"""

FEED_MESSAGES_WITHOUT_VALUES = f"""
    SELECT transaction_key AS msg_key,
           coalesce(array_to_string(list_sort(
               [name FOR name IN json_keys(record) IF name <> 'transaction_id']
           ), ','), '') AS field_names,
           customer_id, purchase_date
    FROM {FEED_RECORDS}
"""

PURCHASE_MESSAGES_WITHOUT_VALUES = f"""
    SELECT transaction_id::VARCHAR AS msg_key, customer_id, purchase_date,
           len(product)::INTEGER AS item_count, {basket_total("product")}::DOUBLE AS basket_total
    FROM purchases
"""

DECODE_MESSAGES = """
    SELECT msg_offset, published_at,
           try(decode(msg_key)) AS msg_key, try(decode(msg_value)) AS msg_value
    FROM topic_messages
"""

PARSE_MESSAGES = f"""
    SELECT msg_offset, transaction_key, readable, customer_id, purchase_date,
           len(product)::INTEGER AS item_count
    FROM {MESSAGES}
"""

MESSAGE_LINE_ITEMS = f"""
    SELECT msg_offset, item_no, name, price, quantity, customer_id,
           purchase_day::TIMESTAMP AS purchase_date, amount::DOUBLE AS amount
    FROM {MESSAGE_LINES}
"""

VALIDATE_FEED_RESPONSES = f"""
    SELECT response_id, verdict,
           CASE WHEN json_type(parsed) = 'ARRAY' THEN len(records)::INTEGER END AS record_count,
           CASE WHEN verdict = 'ok'
           THEN len([1 FOR record IN records IF (record ->> 'transaction_id') IS NULL])::INTEGER
           END AS null_ids,
           CASE WHEN verdict = 'ok'
           THEN nullif(min(response_id) OVER (PARTITION BY body), response_id) END AS repeat_of
    FROM {RESPONSES}
"""

RECONCILE_FEED_TOPIC = f"""
    WITH fetches AS (
        SELECT transaction_key, count(*) AS fetched, min(fetched_at) AS first_fetched_at
        FROM {FEED_RECORDS} WHERE transaction_key IS NOT NULL GROUP BY ALL
    ),
    sends AS (SELECT transaction_key, count(msg_value) AS sent FROM {MESSAGES} GROUP BY ALL)
    SELECT transaction_key, fetched, coalesce(sent, 0) AS published, first_fetched_at,
           CASE WHEN published = 0 THEN 'missing' WHEN published < fetched THEN 'short'
           ELSE 'surplus' END AS finding
    FROM fetches LEFT JOIN sends USING (transaction_key)
    WHERE published <> fetched
"""

MESSAGE_FIELD_DRIFT = f"""
    WITH readable AS (
        SELECT publish_day, record, count(*) OVER (PARTITION BY publish_day) AS that_day
        FROM {MESSAGES} WHERE readable
    ),
    fields AS (
        SELECT publish_day, that_day, unnest(json_keys(record)) AS field_name,
               unnest(json_type(record, '$.*')) AS value_type
        FROM readable
    )
    SELECT publish_day, field_name,
           CASE WHEN value_type IN {NUMBER_TYPES} THEN 'number'
                WHEN value_type = 'VARCHAR' THEN 'string' ELSE lower(value_type) END AS json_kind,
           count(*) AS messages, count(*) / that_day AS share,
           min(publish_day) OVER (PARTITION BY field_name, json_kind) AS first_seen,
           field_name IN ('product', 'customer_id', 'purchase_date') AS is_declared
    FROM fields GROUP BY publish_day, that_day, field_name, json_kind
"""

_FIRST_DELIVERIES = f"""(
    FROM {MESSAGES}
    QUALIFY transaction_key IS NULL OR row_number() OVER (PARTITION BY msg_key, msg_value) = 1
)"""
REDELIVERY_IMPACT = f"""
    SELECT customer_id, every.frequency AS frequency_all, once.frequency AS frequency_once,
           every.total_price AS total_price_all, once.total_price AS total_price_once,
           every.rfm_score AS rfm_score_all, once.rfm_score AS rfm_score_once
    FROM {scores_sql(MESSAGE_LINES)} AS every
    JOIN {scores_sql(line_items_sql(_FIRST_DELIVERIES))} AS once USING (customer_id)
    WHERE frequency_all <> frequency_once OR rfm_score_all <> rfm_score_once
"""
