"""Shared SQL fragments for the DuckDB reference queries: dates, amounts, messages and scoring.

The SQL favors readability, using whole-table windows and all item pairs in a basket. It is
deliberately independent of the algorithms in the Spark code that it validates.
"""

AS_OF = "DATE '2024-08-26'"
CUTOFF = "DATE '2024-05-28'"

SCORE_DIGIT_COLUMNS = "recency_score, frequency_score, monetary_score"
SCORE_COLUMNS = (
    f"customer_id, purchase_date, total_price, {SCORE_DIGIT_COLUMNS}, rfm_score"
)

INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def parse_date_sql(text: str) -> str:
    """Build SQL that parses an MM/dd/yyyy string to a date, or null if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') AND {text} NOT LIKE '%0000'
        THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def amount(quantity: str, price: str) -> str:
    """Build SQL for quantity times price, rounded to cents via its string representation.

    Doubles of magnitude 10^16 or more have no fractional part and aren't rounded.
    """
    gross = f"({quantity} * {price})::DOUBLE"
    return f"""
        CASE WHEN abs({gross}) < 1e16
             THEN TRY_CAST({gross}::VARCHAR AS DECIMAL(20, 2))::VARCHAR::DOUBLE
             WHEN isfinite({gross}) THEN {gross} END"""


UNROUNDED_AMOUNT = """
    CASE WHEN abs(price) < 1e16
         THEN (quantity * TRY_CAST(price::VARCHAR AS DECIMAL(22, 6)))::VARCHAR::DOUBLE
         WHEN isfinite(quantity * price) THEN quantity * price END"""


def exact_total(values: str) -> str:
    """Build SQL that sums a list of doubles as decimals, via their string representations.

    Values of magnitude 10^26 or more are summed as doubles.
    """
    return f"""list_sum([
        list_sum([TRY_CAST(x::VARCHAR AS DECIMAL(32, 6)) FOR x IN {values}])::VARCHAR::DOUBLE,
        list_sum([x FOR x IN {values} IF abs(x) >= 1e26])
    ])"""


def exact_sum(value: str, window: str = "") -> str:
    """Build SQL that applies :func:`exact_total` as an aggregate or window function."""
    return exact_total(f"(list({value}) {window and 'OVER'} {window})")


def basket_total(basket: str) -> str:
    return exact_total(
        f"[{amount('item.quantity', 'item.price')} FOR item IN {basket}]"
    )


def parse_basket_sql(text: str) -> str:
    """Build SQL that parses a JSON basket: an array of objects and nulls, or a single object."""
    return f"""[
        CASE WHEN json_type(element) = 'OBJECT' THEN {{
            'name': element ->> 'name',
            'price': CASE WHEN json_type(element, 'price') IN {NUMBER_TYPES}
                     THEN TRY_CAST(element ->> 'price' AS DOUBLE) END,
            'quantity': CASE WHEN json_type(element, 'quantity') IN {INTEGER_TYPES}
                        THEN TRY_CAST(element ->> 'quantity' AS INTEGER) END
        }} END
        FOR element IN CASE
            WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN [TRY_CAST({text} AS JSON)]
            WHEN json_type(TRY_CAST({text} AS JSON)) = 'ARRAY'
                AND list_has_all(['OBJECT', 'NULL'], json_type(TRY_CAST({text} AS JSON), '$[*]'))
            THEN json_extract(TRY_CAST({text} AS JSON), '$[*]')
        END
    ]"""


def record_fields(record: str) -> str:
    """Build a select list that extracts the customer id, date and basket from a JSON record."""
    return f"""
        {record} ->> 'customer_id' AS customer_id,
        {record} ->> 'purchase_date' AS purchase_date,
        {parse_basket_sql(f"({record} ->> 'product')")} AS product"""


def record_id(record: str) -> str:
    raw_id = f"({record} ->> 'transaction_id')"
    return rf"CASE WHEN regexp_full_match({raw_id}, '-?\d+') THEN TRY_CAST({raw_id} AS BIGINT) END"


def line_items_sql(purchases: str) -> str:
    return f"""(
        SELECT * EXCLUDE (item), item.name, item.price, item.quantity,
               {parse_date_sql("purchase_date")} AS purchase_day,
               {amount("item.quantity", "item.price")} AS amount
        FROM (
            SELECT * EXCLUDE (product), unnest(product) AS item,
                   generate_subscripts(product, 1)::INTEGER AS item_no
            FROM {purchases}
        )
    )"""


def metrics_sql(lines: str, population: str = "0", counted: str = "customer_id") -> str:
    """Build a subquery of metrics grouped by the ``population`` expression and customer."""
    return f"""(
        SELECT {population} AS population, customer_id,
               max(purchase_day)::TIMESTAMP AS purchase_date,
               ({AS_OF} - max(purchase_day))::INTEGER AS days_diff,
               count({counted}) AS frequency,
               {exact_sum("amount")} AS spend,
               {exact_sum("amount")} AS total_price
        FROM {lines} GROUP BY ALL
    )"""


def bucket(value: str, cut_points: str) -> str:
    return f"""
        CASE WHEN {value} <= {cut_points}[1] THEN 1 WHEN {value} <= {cut_points}[2] THEN 2
             WHEN {value} <= {cut_points}[3] THEN 3 ELSE 4 END"""


def cut_points_sql(metrics: str) -> str:
    return f"""(
        SELECT population,
               quantile_disc(days_diff, [0.25, 0.5, 0.75]) AS day_cuts,
               quantile_disc(frequency, [0.25, 0.5, 0.75]) AS frequency_cuts,
               quantile_disc(spend, [0.25, 0.5, 0.75]) AS spend_cuts
        FROM {metrics} GROUP BY population
    )"""


def scores_sql(lines: str, population: str = "0", counted: str = "customer_id") -> str:
    """Build a subquery of non-null customers' metrics and scores, with cut points per population."""
    return f"""(
        WITH metrics AS {metrics_sql(lines, population, counted)}
        SELECT metrics.*,
               5 - {bucket("days_diff", "day_cuts")} AS recency_score,
               {bucket("frequency", "frequency_cuts")} AS frequency_score,
               {bucket("spend", "spend_cuts")} AS monetary_score,
               concat({SCORE_DIGIT_COLUMNS}) AS rfm_score
        FROM metrics JOIN {cut_points_sql("metrics")} USING (population)
        WHERE customer_id IS NOT NULL
    )"""


PURCHASE_LINES = line_items_sql("purchases")
PURCHASE_METRICS = metrics_sql(PURCHASE_LINES)
PURCHASE_SCORES = scores_sql(PURCHASE_LINES)

MESSAGES = f"""(
    SELECT *, published_at::DATE AS publish_day,
           nullif(try(decode(msg_key)), 'None') AS transaction_key,
           record IS NOT NULL AS readable,
           {record_fields("record")}
    FROM (
        SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS record
        FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM topic_messages)
    )
)"""
MESSAGE_LINES = line_items_sql(
    f"(SELECT * EXCLUDE (record, msg_value) FROM {MESSAGES})"
)

RESPONSES = """(
    SELECT *, CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN parsed IS NULL THEN 'not_json'
        WHEN json_type(parsed) <> 'ARRAY' THEN 'not_array'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT list_has_all(['OBJECT'], json_type(parsed, '$[*]')) THEN 'not_records'
        WHEN NOT list_bool_and([json_exists(record, 'transaction_id') FOR record IN records])
            THEN 'missing_id'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS parsed, json_extract(parsed, '$[*]') AS records
        FROM feed_responses
    )
)"""
FEED_RECORDS = f"""(
    SELECT *, record ->> 'transaction_id' AS transaction_key, {record_fields("record")}
    FROM (
        SELECT response_id, fetched_at, unnest(records) AS record
        FROM {RESPONSES} WHERE verdict = 'ok'
    )
)"""

_PARSE_DIGIT_TEMPLATE = (
    "CASE WHEN regexp_full_match({0}, '[1-4]') THEN TRY_CAST({0} AS INTEGER) END AS {0}"
)
PARSED_STORED_SCORES = rf"""(
    SELECT *, coalesce(customer_id IS NOT NULL
                       AND rfm_score = (100 * recency_score + 10 * frequency_score
                                        + monetary_score)::VARCHAR, false) AS is_valid
    FROM (
        SELECT transaction_id, customer_id,
               CASE WHEN regexp_full_match(purchase_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.0)?')
                         AND purchase_date NOT LIKE '0000%'
               THEN try_strptime(purchase_date[:19], '%Y-%m-%d %H:%M:%S') END AS purchase_date,
               CASE WHEN regexp_full_match(total_price, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                         AND isfinite(TRY_CAST(total_price AS DOUBLE))
               THEN TRY_CAST(total_price AS DOUBLE) END AS total_price,
               {", ".join(_PARSE_DIGIT_TEMPLATE.format(name) for name in SCORE_DIGIT_COLUMNS.split(", "))},
               CASE WHEN regexp_full_match(rfm_score, '[1-4]{{3}}') THEN rfm_score END AS rfm_score
        FROM stored_scores
    )
)"""
VALID_STORED_SCORES = f"""(
    SELECT *, lag(rfm_score) OVER in_order AS previous_score,
           lead(transaction_id) OVER in_order IS NULL AS is_newest
    FROM {PARSED_STORED_SCORES} WHERE is_valid
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_id)
)"""
CURRENT_STORED_SCORES = f"(FROM {VALID_STORED_SCORES} WHERE is_newest)"
