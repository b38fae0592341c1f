"""DuckDB SQL reference queries for :mod:`tillrank.plans.score_table`."""

from tillrank.plans.inputs_sql import (
    CURRENT_STORED_SCORES,
    FEED_RECORDS,
    MESSAGE_LINES,
    PURCHASE_SCORES,
    SCORE_COLUMNS,
    PARSED_STORED_SCORES,
    VALID_STORED_SCORES,
    line_items_sql,
    scores_sql,
)

_FITS_COLUMN_WIDTH = "length(customer_id) <= 255"

FEED_SCORES_WITHOUT_ROW_NUMBERS = f"""
    SELECT {SCORE_COLUMNS} FROM {scores_sql(line_items_sql(FEED_RECORDS))} WHERE {_FITS_COLUMN_WIDTH}
"""

TOPIC_SCORES_WITHOUT_ROW_NUMBERS = f"""
    SELECT {SCORE_COLUMNS} FROM {scores_sql(MESSAGE_LINES)} WHERE {_FITS_COLUMN_WIDTH}
"""

APPENDED_TABLE_WITHOUT_ROW_NUMBERS = f"""
    SELECT transaction_id AS earlier_id, {SCORE_COLUMNS} FROM {PARSED_STORED_SCORES}
    UNION ALL SELECT NULL, {SCORE_COLUMNS} FROM {PURCHASE_SCORES} WHERE {_FITS_COLUMN_WIDTH}
"""

READ_STORED_SCORES = f"SELECT * FROM {PARSED_STORED_SCORES}"

UPSERT_CURRENT_SCORES = f"""
    WITH old AS {CURRENT_STORED_SCORES}, new AS {scores_sql(MESSAGE_LINES)}
    SELECT {SCORE_COLUMNS}, previous_score,
           CASE WHEN previous_score IS NULL THEN 'inserted'
                WHEN previous_score = rfm_score THEN 'refreshed' ELSE 'changed' END AS outcome
    FROM new
    LEFT JOIN (SELECT customer_id, rfm_score AS previous_score FROM old) USING (customer_id)
    UNION ALL
    SELECT {SCORE_COLUMNS}, rfm_score, 'kept' FROM old ANTI JOIN new USING (customer_id)
"""

LATEST_STORED_SCORES = f"""
    SELECT customer_id, transaction_id, purchase_date, total_price, rfm_score, previous_score,
           count(*) OVER (PARTITION BY customer_id) AS times_scored
    FROM {VALID_STORED_SCORES} QUALIFY is_newest
"""

SCORE_HISTORY_INTERVALS = f"""
    SELECT customer_id, version_no, rfm_score, min(transaction_id) AS valid_from,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
           count(*) AS times_scored, bool_or(is_newest) AS is_current
    FROM (
        SELECT *, (count_if(rfm_score IS DISTINCT FROM previous_score)
                   OVER (PARTITION BY customer_id ORDER BY transaction_id))::INTEGER AS version_no
        FROM {VALID_STORED_SCORES}
    )
    GROUP BY customer_id, version_no, rfm_score
"""

RECOVER_STORED_RUNS = """
    WITH RECURSIVE linked AS (
        SELECT transaction_id AS id, customer_id,
               CASE WHEN customer_id IS NOT NULL
               THEN lag(id) OVER (PARTITION BY customer_id ORDER BY id) END AS previous
        FROM stored_scores
    ),
    runs (run_no, start) AS (
        SELECT 1, min(id) FROM linked
        UNION ALL
        SELECT run_no + 1, (SELECT min(id) FROM linked WHERE previous >= start)
        FROM runs WHERE start IS NOT NULL
    )
    SELECT run_no, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count,
           count(customer_id) FILTER (previous IS NULL) AS new_customers
    FROM linked ASOF JOIN runs ON id >= start GROUP BY run_no
"""

SEGMENT_FORECAST = f"""
    WITH RECURSIVE valid AS {VALID_STORED_SCORES},
    today AS (SELECT rfm_score, count_if(is_newest)::DOUBLE AS customers FROM valid GROUP BY ALL),
    moves AS (
        SELECT previous_score AS source, rfm_score AS target,
               count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
        FROM valid WHERE source IS NOT NULL GROUP BY source, target
    ),
    chances AS (
        FROM moves
        UNION ALL
        SELECT rfm_score, rfm_score, (rfm_score NOT IN (SELECT source FROM moves))::INTEGER
        FROM today
    ),
    forecast (step_no, rfm_score, expected_customers) AS (
        SELECT 0, * FROM today
        UNION ALL
        SELECT step_no + 1, target, sum(expected_customers * chance)
        FROM forecast JOIN chances ON rfm_score = source WHERE step_no < 12 GROUP BY ALL
    )
    SELECT * FROM forecast
"""
