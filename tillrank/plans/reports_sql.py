"""DuckDB SQL reference queries for :mod:`tillrank.plans.reports`.

Includes exact baselines for the approximate reports.
"""

from tillrank.plans.inputs_sql import (
    AS_OF,
    SCORE_DIGIT_COLUMNS,
    PURCHASE_LINES,
    PURCHASE_METRICS,
    PURCHASE_SCORES,
    basket_total,
    exact_sum,
    parse_date_sql,
)

RFM_SEGMENT_CUBE = f"""
    WITH scores AS {PURCHASE_SCORES}
    SELECT coalesce(recency_score, 0) AS recency_score,
           coalesce(frequency_score, 0) AS frequency_score,
           coalesce(monetary_score, 0) AS monetary_score,
           count(*) AS customers, count(*) / (SELECT count(*) FROM scores) AS customer_share,
           sum(frequency)::BIGINT AS line_count, {exact_sum("spend")} AS total_price,
           avg(days_diff) AS mean_days, quantile_disc(spend, 0.5)::DOUBLE AS median_spend
    FROM scores GROUP BY CUBE ({SCORE_DIGIT_COLUMNS}) HAVING count(*) > 0
"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
    SELECT rfm_score,
           (row_number() OVER (PARTITION BY rfm_score ORDER BY spend DESC, customer_id))::INTEGER
               AS spend_rank,
           customer_id, purchase_date, total_price,
           count(*) OVER (PARTITION BY rfm_score) AS segment_customers
    FROM {PURCHASE_SCORES} WHERE spend IS NOT NULL QUALIFY spend_rank <= 10
"""

SEGMENT_TOP_PRODUCTS = f"""
    WITH scores AS (
        SELECT *, count(*) OVER (PARTITION BY rfm_score) AS in_segment, count(*) OVER () AS everyone
        FROM {PURCHASE_SCORES}
    ),
    products AS (
        SELECT rfm_score, in_segment, everyone, name, count(DISTINCT customer_id) AS buyers,
               {exact_sum("amount")} AS revenue
        FROM {PURCHASE_LINES} JOIN scores USING (customer_id) WHERE name IS NOT NULL GROUP BY ALL
    )
    SELECT rfm_score,
           (row_number() OVER (PARTITION BY rfm_score ORDER BY buyers DESC, name))::INTEGER
               AS product_rank,
           name, buyers, revenue,
           (buyers / in_segment) / (sum(buyers) OVER (PARTITION BY name) / everyone) AS lift
    FROM products QUALIFY product_rank <= 5
"""

WINBACK_AUDIENCE = f"""
    SELECT customer_id, rfm_score, days_diff, total_price, top_product, top_product_spend
    FROM {PURCHASE_SCORES}
    LEFT JOIN (
        SELECT customer_id, name AS top_product, {exact_sum("amount")} AS top_product_spend
        FROM {PURCHASE_LINES} WHERE name IS NOT NULL AND amount IS NOT NULL
        GROUP BY customer_id, name
        QUALIFY row_number()
            OVER (PARTITION BY customer_id ORDER BY {exact_sum("amount")} DESC, name) = 1
    ) USING (customer_id)
    WHERE monetary_score = 4 AND recency_score <= 2 AND spend IS NOT NULL AND days_diff IS NOT NULL
"""

METRIC_PERCENTILE_RANKS = f"""
    SELECT customer_id,
           CASE WHEN days_diff IS NOT NULL
           THEN cume_dist() OVER (PARTITION BY days_diff IS NULL ORDER BY days_diff DESC)
           END AS recency_pct,
           cume_dist() OVER (ORDER BY frequency) AS frequency_pct,
           CASE WHEN spend IS NOT NULL
           THEN cume_dist() OVER (PARTITION BY spend IS NULL ORDER BY spend) END AS monetary_pct
    FROM {PURCHASE_METRICS} WHERE customer_id IS NOT NULL
"""

SPEND_CONCENTRATION = f"""
    SELECT top_percent::INTEGER AS top_percent, place AS customers, running::DOUBLE AS spend,
           running / everything AS spend_share, total_price AS min_spend
    FROM (
        SELECT total_price, row_number() OVER best_first AS place, count(*) OVER () AS n,
               {exact_sum("spend", "best_first")} AS running,
               {exact_sum("spend", "()")} AS everything
        FROM {PURCHASE_METRICS} WHERE customer_id IS NOT NULL AND spend > 0
        WINDOW best_first AS (ORDER BY spend DESC, customer_id)
    )
    JOIN range(1, 101) AS percents (top_percent) ON place = (top_percent * n + 99) // 100
"""

COHORT_RETENTION = f"""
    SELECT cohort_month, date_diff('month', cohort_month, purchase_day)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention, {exact_sum("amount")} AS revenue
    FROM (
        SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT *, date_trunc('month', min(purchase_day) OVER (PARTITION BY customer_id))::DATE
                      AS cohort_month
            FROM {PURCHASE_LINES} WHERE customer_id IS NOT NULL AND purchase_day IS NOT NULL
        )
    )
    GROUP BY cohort_month, months_since, cohort_size
"""

_VISITS = f"""(
    SELECT customer_id, {parse_date_sql("purchase_date")} AS purchase_day FROM purchases
    WHERE customer_id IS NOT NULL AND purchase_day IS NOT NULL AND len(product) > 0
)"""

PURCHASE_GAPS = f"""
    SELECT customer_id, count(*)::INTEGER AS purchase_days, avg(gap) AS mean_gap,
           quantile_disc(gap, 0.5)::INTEGER AS median_gap, max(gap)::INTEGER AS longest_gap,
           ({AS_OF} - max(purchase_day))::INTEGER AS days_since,
           days_since > longest_gap AS is_overdue
    FROM (
        SELECT *, purchase_day
                  - lag(purchase_day) OVER (PARTITION BY customer_id ORDER BY purchase_day) AS gap
        FROM (SELECT DISTINCT * FROM {_VISITS} WHERE purchase_day <= {AS_OF})
    )
    GROUP BY customer_id HAVING count(*) >= 2
"""

REVENUE_ROLLUP = f"""
    SELECT period[1] AS grain, period[2] AS period_name,
           count(*) FILTER (item_no = 1) AS purchase_count, count(*) AS line_count,
           sum(quantity)::BIGINT AS units, {exact_sum("amount")} AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, unnest([
            ['day', strftime(purchase_day, '%Y-%m-%d')],
            ['month', strftime(purchase_day, '%Y-%m')],
            ['year', strftime(purchase_day, '%Y')],
            ['undated', if(purchase_day IS NULL, 'undated', NULL)],
            ['all', 'all']
        ]) AS period
        FROM {PURCHASE_LINES}
    )
    WHERE period_name IS NOT NULL GROUP BY ALL
"""

BASKET_VALUES = f"""
    SELECT strftime({parse_date_sql("purchase_date")}, '%Y-%m') AS purchase_month,
           {basket_total("product")}::DOUBLE AS value
    FROM purchases WHERE purchase_month IS NOT NULL AND value IS NOT NULL
"""

EXACT_ACTIVE_CUSTOMERS = f"""
    WITH visits AS {_VISITS},
    days AS (SELECT purchase_day AS day, count(*) AS purchase_count FROM visits GROUP BY ALL)
    SELECT day AS purchase_day, purchase_count,
           count(DISTINCT customer_id) FILTER (day - purchase_day < 1) AS active_1d,
           count(DISTINCT customer_id) FILTER (day - purchase_day < 7) AS active_7d,
           count(DISTINCT customer_id) FILTER (day - purchase_day < 30) AS active_30d,
           count(DISTINCT customer_id) AS active_365d
    FROM days JOIN visits ON purchase_day BETWEEN day - 364 AND day GROUP BY day, purchase_count
"""

PRICE_OUTLIERS = f"""
    SELECT transaction_id, item_no, customer_id, name, price, quantity,
           quantile_disc(price, 0.5) OVER (PARTITION BY name) AS median_price
    FROM {PURCHASE_LINES} WHERE name IS NOT NULL AND price > 0 AND isfinite(price)
    QUALIFY price > 10 * median_price OR price * 10 < median_price
"""

_BASKET_ITEMS = """(
    SELECT basket_id, unnest(list_distinct([item.name FOR item IN product])) AS name
    FROM (SELECT row_number() OVER () AS basket_id, product FROM {purchases})
)"""

PRODUCT_COMPANIONS = f"""
    WITH members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY name) AS holding
        FROM {_BASKET_ITEMS.format(purchases="purchases")}
    )
    SELECT one.name,
           (row_number() OVER (PARTITION BY one.name ORDER BY count(*) DESC, other.name))::INTEGER
               AS companion_rank,
           other.name AS companion, count(*) AS baskets, count(*) / one.holding AS confidence,
           confidence / (other.holding / (SELECT count(DISTINCT basket_id) FROM members)) AS lift
    FROM members AS one JOIN members AS other USING (basket_id)
    WHERE one.name <> other.name
    GROUP BY one.name, one.holding, other.name, other.holding HAVING count(*) >= 2
    QUALIFY companion_rank <= 5
"""

FREQUENT_ITEMSETS = f"""
    WITH RECURSIVE members AS MATERIALIZED
        {_BASKET_ITEMS.format(purchases="(SELECT DISTINCT * FROM purchases)")},
    total AS (SELECT count(DISTINCT basket_id) AS n FROM members),
    holders (basket_id, names) AS (
        SELECT basket_id, [name] FROM members
        UNION ALL
        SELECT basket_id, list_append(names, name) AS longer
        FROM holders JOIN members USING (basket_id) WHERE name > names[-1]
        QUALIFY count(*) OVER (PARTITION BY longer)
            >= (SELECT greatest(5, ceil(n / 1000)) FROM total)
    )
    SELECT array_to_string(names, ' | ') AS itemset, len(names)::INTEGER AS set_size,
           count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
    FROM holders WHERE len(names) >= 2 GROUP BY names
"""
