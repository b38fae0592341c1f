"""DuckDB SQL for the plans in :mod:`tillrank.plans.warehouse`."""

from tillrank.plans.inputs_sql import (
    AS_OF,
    CUTOFF,
    MESSAGES,
    PURCHASE_LINES,
    parse_date_sql,
)

LOAD_SALES_MART = f"""
    WITH loaded AS (
        SELECT *, CASE WHEN purchase_day <= {CUTOFF} THEN 1 ELSE 2 END AS load_no
        FROM {PURCHASE_LINES}
    ), facts AS (
        SELECT *, min(load_no) OVER (PARTITION BY customer_id) AS customer_load,
               min(load_no) OVER (PARTITION BY name) AS product_load
        FROM loaded
    )
    SELECT load_no, transaction_id, item_no, purchase_day,
           dense_rank() OVER (ORDER BY customer_load, customer_id NULLS FIRST) AS customer_key,
           customer_id, customer_load,
           dense_rank() OVER (ORDER BY product_load, name NULLS FIRST) AS product_key,
           name, product_load, quantity, price, amount
    FROM facts"""

PURGE_LAPSED_CUSTOMERS = f"""
    WITH records AS (
        SELECT 'purchases' AS table_name, customer_id, purchase_date FROM purchases
        UNION ALL SELECT 'raw_archive', nullif(customer_id, 'None'), purchase_date FROM raw_archive
        UNION ALL SELECT 'stored_scores', customer_id, NULL FROM stored_scores
        UNION ALL SELECT NULL, customer_id, purchase_date FROM {MESSAGES}
    ), dated AS (
        SELECT table_name, customer_id,
               max(CASE WHEN customer_id IS NOT NULL THEN {parse_date_sql("purchase_date")} END)
                   OVER (PARTITION BY customer_id) AS last_activity
        FROM records
    )
    SELECT table_name, customer_id, last_activity, count(*) AS rows_before,
           CASE WHEN {AS_OF} - last_activity > 365 THEN 0 ELSE count(*) END AS rows_after
    FROM dated WHERE table_name IS NOT NULL
    GROUP BY table_name, customer_id, last_activity"""
