"""DuckDB SQL reference queries for :mod:`tillrank.plans.steps`."""

from tillrank.plans.inputs_sql import (
    SCORE_DIGIT_COLUMNS,
    PURCHASE_LINES,
    PURCHASE_SCORES,
    UNROUNDED_AMOUNT,
    exact_sum,
)

PURCHASES_WITHOUT_ROW_IDS = """
    SELECT transaction_id, customer_id, purchase_date, len(product)::INTEGER AS item_count
    FROM purchases
"""

LINE_ITEMS = f"""
    SELECT transaction_id, item_no, name, price, quantity, customer_id,
           purchase_day::TIMESTAMP AS purchase_date, amount::DOUBLE AS amount
    FROM {PURCHASE_LINES}
"""

CUSTOMER_MONETARY_UNROUNDED = f"""
    SELECT customer_id,
           {exact_sum(UNROUNDED_AMOUNT)} AS total_price
    FROM {PURCHASE_LINES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_FREQUENCY_BY_ID = f"""
    SELECT customer_id, count(transaction_id) AS frequency
    FROM {PURCHASE_LINES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SCORE_RECENCY = f"SELECT customer_id, days_diff, recency_score FROM {PURCHASE_SCORES}"

SCORE_FREQUENCY = (
    f"SELECT customer_id, frequency, frequency_score FROM {PURCHASE_SCORES}"
)

SCORE_MONETARY = (
    f"SELECT customer_id, total_price, monetary_score FROM {PURCHASE_SCORES}"
)

JOIN_METRICS = f"""
    SELECT customer_id, days_diff, frequency, total_price, {SCORE_DIGIT_COLUMNS}, rfm_score
    FROM {PURCHASE_SCORES}
"""
