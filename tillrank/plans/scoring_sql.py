"""DuckDB SQL reference queries for :mod:`tillrank.plans.scoring`."""

from tillrank.plans.inputs_sql import (
    AS_OF,
    CUTOFF,
    SCORE_DIGIT_COLUMNS,
    PURCHASE_LINES,
    PURCHASE_METRICS,
    PURCHASE_SCORES,
    SCORE_COLUMNS,
    amount,
    basket_total,
    bucket,
    cut_points_sql,
    exact_sum,
    line_items_sql,
    metrics_sql,
    scores_sql,
    parse_basket_sql,
    parse_date_sql,
)

RFM_SCORES = f"SELECT {SCORE_COLUMNS} FROM {PURCHASE_SCORES}"

CUSTOMER_METRICS = f"""
    SELECT customer_id, purchase_date, days_diff, frequency, total_price
    FROM {PURCHASE_METRICS} WHERE customer_id IS NOT NULL
"""

METRIC_QUARTILES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value) AS place,
               count(*) OVER (PARTITION BY metric) AS n
        FROM (
            UNPIVOT (SELECT COLUMNS('days_diff|frequency|total_price')::DOUBLE
                     FROM {PURCHASE_METRICS})
            ON days_diff, frequency, total_price INTO NAME metric VALUE value
        )
    )
    SELECT metric, count(value) AS value_count,
           max(value) FILTER (place = ceil(n / 4)) AS q1,
           max(value) FILTER (place = ceil(n / 2)) AS q2,
           max(value) FILTER (place = ceil(3 * n / 4)) AS q3
    FROM (VALUES ('days_diff'), ('frequency'), ('total_price')) AS metrics (metric)
    LEFT JOIN ranked USING (metric)
    GROUP BY metric
"""

_ORDER_LINES = f"""(
    SELECT o_custkey::VARCHAR AS customer_id, o_orderdate::DATE AS purchase_day,
           {amount("l_quantity", "p_retailprice")} AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
)"""
RFM_FROM_ORDER_TABLES = f"SELECT {SCORE_COLUMNS} FROM {scores_sql(_ORDER_LINES)}"

_ARCHIVED_PURCHASES = f"""(
    SELECT nullif(customer_id, 'None') AS customer_id, purchase_date,
           {parse_basket_sql("raw_archive.product")} AS product
    FROM raw_archive
)"""
RFM_FROM_ARCHIVE = (
    f"SELECT {SCORE_COLUMNS} FROM {scores_sql(line_items_sql(_ARCHIVED_PURCHASES))}"
)

_USABLE_PURCHASES = f"""(
    WITH trimmed AS (SELECT * REPLACE (trim(customer_id, ' ') AS customer_id) FROM purchases)
    SELECT customer_id, {parse_date_sql("purchase_date")} AS purchase_day,
           {basket_total("product")} AS amount
    FROM (
        SELECT DISTINCT * FROM trimmed WHERE transaction_id IS NOT NULL
        UNION ALL SELECT * FROM trimmed WHERE transaction_id IS NULL
    )
    WHERE customer_id <> '' AND purchase_day <= {AS_OF} AND amount IS NOT NULL
)"""
RFM_CLEANED = f"""
    SELECT customer_id, purchase_date, frequency AS purchase_count, total_price, {SCORE_DIGIT_COLUMNS}, rfm_score
    FROM {scores_sql(_USABLE_PURCHASES)}
"""

RFM_BY_PRODUCT = f"""
    SELECT population AS name, {SCORE_COLUMNS} FROM {scores_sql(PURCHASE_LINES, "name")}
"""

_LINES_BY_MONTH_END = f"""(
    SELECT lines.*, last_day(month) AS as_of
    FROM {PURCHASE_LINES} AS lines
    JOIN generate_series(DATE '2023-08-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS months (month)
        ON purchase_day <= last_day(month)
)"""
RFM_MONTHLY_SNAPSHOTS = f"""
    SELECT population AS as_of, {SCORE_COLUMNS} FROM {scores_sql(_LINES_BY_MONTH_END, "as_of")}
"""

# Recency is always relative to the later as-of date, so its frozen cut points are offset by 90 days.
SCORE_WITH_FROZEN_CUTS = f"""
    WITH lines AS {PURCHASE_LINES},
    earlier AS (FROM lines WHERE {CUTOFF} - purchase_day BETWEEN 0 AND 364),
    later AS (FROM lines WHERE {AS_OF} - purchase_day BETWEEN 0 AND 364)
    SELECT customer_id, days_diff, frequency, total_price,
           concat(5 - {bucket("days_diff + 90", "day_cuts")},
                  {bucket("frequency", "frequency_cuts")},
                  {bucket("spend", "spend_cuts")}) AS frozen_score,
           rfm_score AS fresh_score
    FROM {scores_sql("later")} LEFT JOIN {cut_points_sql(metrics_sql("earlier"))} USING (population)
"""

_PERIODS = f"""
    lines AS {PURCHASE_LINES},
    earlier AS {scores_sql(f"(FROM lines WHERE purchase_day <= {CUTOFF})")},
    since AS {metrics_sql(f"(FROM lines WHERE purchase_day BETWEEN {CUTOFF} + 1 AND {AS_OF})")}
"""

SCORE_MIGRATION_MATRIX = f"""
    WITH {_PERIODS}, later AS {scores_sql(f"(FROM lines WHERE purchase_day <= {AS_OF})")}
    SELECT coalesce(earlier.rfm_score, 'new') AS from_score, later.rfm_score AS to_score,
           count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY from_score) AS share,
           coalesce({exact_sum("since.spend")}, 0)::DOUBLE AS period_spend
    FROM later LEFT JOIN earlier USING (customer_id) LEFT JOIN since USING (customer_id)
    GROUP BY from_score, to_score
"""

RFM_BACKTEST = f"""
    WITH {_PERIODS}
    SELECT rfm_score, customers, buyers, buyers / customers AS response_rate,
           response_rate / nullif(sum(buyers) OVER () / sum(customers) OVER (), 0) AS lift,
           later_spend
    FROM (
        SELECT rfm_score, count(*) AS customers, count(since.frequency) AS buyers,
               coalesce({exact_sum("since.spend")}, 0)::DOUBLE AS later_spend
        FROM earlier LEFT JOIN since USING (customer_id) GROUP BY rfm_score
    )
"""
