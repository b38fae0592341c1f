"""DuckDB SQL that reproduces the final results of :mod:`tillrank.plans.streams`."""

from tillrank.plans.inputs_sql import (
    CURRENT_STORED_SCORES,
    SCORE_DIGIT_COLUMNS,
    MESSAGES,
    MESSAGE_LINES,
    PURCHASE_LINES,
    PURCHASE_METRICS,
    SCORE_COLUMNS,
    amount,
    basket_total,
    exact_sum,
    scores_sql,
    parse_date_sql,
)

_SCORE_COLUMNS_WITH_FREQUENCY = f"customer_id, purchase_date, frequency, total_price, {SCORE_DIGIT_COLUMNS}, rfm_score"
_BASKETS = f"""(
    SELECT *, {parse_date_sql("purchase_date")} AS purchase_day, len(product)::INTEGER AS item_count,
           {basket_total("product")} AS basket_total,
           octet_length(msg_value)::INTEGER AS value_bytes
    FROM {MESSAGES}
)"""
_DAILY_SCORES = scores_sql(MESSAGE_LINES, "publish_day")
_CUMULATIVE_SCORES = scores_sql(
    f"""(
        FROM {MESSAGE_LINES}
        JOIN (SELECT DISTINCT published_at::DATE AS run_day FROM topic_messages)
            ON publish_day <= run_day
    )""",
    "run_day",
)

STREAM_RFM_PER_BATCH = (
    f"SELECT population AS batch_day, {SCORE_COLUMNS} FROM {_DAILY_SCORES}"
)

STREAM_RESUME_SCORING = f"""
    SELECT population AS run_no, {SCORE_COLUMNS}
    FROM {scores_sql(MESSAGE_LINES, "if(published_at < TIMESTAMP '2024-08-24', 1, 2)")}
"""

REPLAY_FULL_HISTORY = (
    f"SELECT population AS run_day, {SCORE_COLUMNS} FROM {_CUMULATIVE_SCORES}"
)

RETRY_FAILED_RUN = f"""
    SELECT population AS batch_day, rfm_score, count(*) AS stored_rows, count(*) AS customers,
           {exact_sum("spend")} AS total_price
    FROM {_DAILY_SCORES} GROUP BY ALL
"""

STREAM_RFM_CUMULATIVE = (
    f"SELECT {_SCORE_COLUMNS_WITH_FREQUENCY} FROM {scores_sql(MESSAGE_LINES)}"
)

STREAM_SCORE_CHANGES = f"""
    SELECT population AS batch_day, customer_id,
           lag(rfm_score) OVER (PARTITION BY customer_id ORDER BY population) AS old_score,
           rfm_score AS new_score, coalesce(had_lines, false) AS had_lines
    FROM {_CUMULATIVE_SCORES}
    LEFT JOIN (
        SELECT DISTINCT publish_day AS population, customer_id, true AS had_lines
        FROM {MESSAGE_LINES}
    ) USING (population, customer_id)
    QUALIFY old_score IS DISTINCT FROM new_score
"""

_HISTORY_AND_NEW_LINES = f"""(
    SELECT customer_id, purchase_day, amount FROM {PURCHASE_LINES}
    UNION ALL
    SELECT customer_id, purchase_day, amount FROM {MESSAGE_LINES}
    ANTI JOIN purchases ON transaction_key = transaction_id::VARCHAR
)"""
BACKFILL_THEN_STREAM_SCORES = (
    f"SELECT {_SCORE_COLUMNS_WITH_FREQUENCY} FROM {scores_sql(_HISTORY_AND_NEW_LINES)}"
)

QUARANTINE_MESSAGES = f"""
    SELECT msg_offset, CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(customer_id, '') = '' THEN 'no_customer'
        WHEN purchase_day IS NULL THEN 'bad_date'
        WHEN item_count IS NULL THEN 'no_basket'
        WHEN item_count = 0 THEN 'empty_basket'
        WHEN list_count([{amount("item.quantity", "item.price")} FOR item IN product]) < item_count
            THEN 'bad_item'
    END AS reason, value_bytes
    FROM {_BASKETS} WHERE reason IS NOT NULL
"""

ARCHIVE_RAW_MESSAGES = f"""
    SELECT product, customer_id, purchase_date, bool_and(is_new) AS is_new
    FROM (
        SELECT *, false AS is_new FROM raw_archive
        UNION ALL
        SELECT coalesce(to_json(product)::VARCHAR, 'null'), coalesce(customer_id, 'None'),
               coalesce(purchase_date, 'None'), true
        FROM {MESSAGES}
    )
    GROUP BY ALL
"""

UPSERT_PURCHASES = f"""
    WITH history AS (SELECT *, transaction_id::VARCHAR AS transaction_key FROM purchases),
    winners AS (
        FROM {MESSAGES} WHERE transaction_key IS NOT NULL AND (readable OR msg_value IS NULL)
        QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY msg_offset DESC) = 1
    )
    SELECT transaction_key, customer_id, purchase_date, len(product)::INTEGER AS item_count,
           {basket_total("product")}::DOUBLE AS basket_total, origin
    FROM (
        SELECT *, 'kept' AS origin FROM history ANTI JOIN winners USING (transaction_key)
        UNION ALL BY NAME
        SELECT *, if(transaction_key IN (SELECT transaction_key FROM history),
                     'updated', 'inserted') AS origin
        FROM winners WHERE msg_value IS NOT NULL
    )
"""

STREAM_DEDUPE_MESSAGES = f"""
    SELECT msg_offset, transaction_key, customer_id, purchase_date, item_count, value_bytes
    FROM {_BASKETS} WHERE readable
    QUALIFY transaction_key IS NULL
        OR row_number() OVER (PARTITION BY transaction_key, msg_value ORDER BY msg_offset) = 1
"""

STREAM_LINE_ITEMS_TO_FOLDER = f"""
    SELECT coalesce(strftime(purchase_day, '%Y-%m'), 'undated') AS purchase_month,
           count(*) AS line_count, count(DISTINCT msg_offset) AS messages,
           count(DISTINCT customer_id) AS customers, {exact_sum("amount")} AS revenue
    FROM {MESSAGE_LINES} GROUP BY ALL
"""

STREAM_DAILY_REVENUE = f"""
    SELECT purchase_day, count(DISTINCT msg_offset) AS purchase_count, count(*) AS line_count,
           {exact_sum("amount")} AS revenue,
           count(DISTINCT msg_offset) FILTER (publish_day - purchase_day > 1) AS late_purchases,
           max(publish_day - purchase_day)::INTEGER AS max_delay_days
    FROM {MESSAGE_LINES} WHERE purchase_day IS NOT NULL GROUP BY purchase_day
"""

STREAM_INGEST_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, published_at) - to_minutes(earlier) AS window_start,
           count(*) AS messages, count(*) FILTER (NOT readable) AS unreadable,
           coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
           coalesce(sum(item_count), 0)::BIGINT AS line_count,
           coalesce({exact_sum("basket_total")}, 0)::DOUBLE AS revenue
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {_BASKETS}) GROUP BY window_start
"""

LINES_PER_CUSTOMER = f"""
    SELECT customer_id, count(*) AS lines
    FROM {MESSAGE_LINES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_ENRICH_WITH_SCORES = f"""
    SELECT msg_offset, customer_id, basket_total::DOUBLE AS basket_total, rfm_score,
           (purchase_day - stored.purchase_date::DATE)::INTEGER AS days_away,
           coalesce(rfm_score LIKE '1%' AND days_away > 0, false) AS is_comeback
    FROM {_BASKETS} LEFT JOIN {CURRENT_STORED_SCORES} AS stored USING (customer_id)
    WHERE item_count > 0
"""

STREAM_TOP_SPENDER_ALERTS = f"""
    SELECT customer_id, msg_offset, published_at, so_far::DOUBLE AS running_spend, purchase_count
    FROM (
        SELECT *, {exact_sum("basket_total", "in_order")} AS so_far,
               count(*) OVER in_order AS purchase_count
        FROM {_BASKETS} WHERE customer_id IS NOT NULL AND basket_total IS NOT NULL
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY msg_offset)
    )
    WHERE so_far > (SELECT quantile_disc(spend, 0.75) FROM {PURCHASE_METRICS})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY msg_offset) = 1
"""
