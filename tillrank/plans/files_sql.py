"""DuckDB reference queries for :mod:`tillrank.plans.files`."""

from tillrank.plans.inputs_sql import (
    INTEGER_TYPES,
    NUMBER_TYPES,
    UNROUNDED_AMOUNT,
    line_items_sql,
    record_fields,
    record_id,
    scores_sql,
)

_RECORDS = """(
    SELECT unnest(CASE
        WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
        WHEN list_has_all(['OBJECT'], json_type(parsed, '$[*]')) THEN json_extract(parsed, '$[*]')
    END) AS record
    FROM (SELECT TRY_CAST(line_text AS JSON) AS parsed FROM export_lines)
)"""
_LINES = line_items_sql(
    f"(SELECT {record_id('record')} AS transaction_id, {record_fields('record')} FROM {_RECORDS})"
)

JSON_FILES_TO_LINE_ITEMS = f"""
    SELECT transaction_id, name, price, quantity, customer_id, purchase_date FROM {_LINES}
"""

_UNROUNDED_LINES = f"""(
    SELECT * REPLACE ({UNROUNDED_AMOUNT} AS amount) FROM {_LINES}
)"""
RFM_FROM_JSON_FILES = f"""
    SELECT customer_id, purchase_date, total_price,
           recency_score, monetary_score, frequency_score, rfm_score
    FROM {scores_sql(_UNROUNDED_LINES, counted="transaction_id")}
"""

INFER_EXPORT_SCHEMA = f"""
    WITH RECURSIVE nodes (parent, path, value) AS (
        SELECT NULL::VARCHAR, '', record FROM {_RECORDS}
        UNION ALL
        SELECT nodes.path,
               nodes.path || if(json_type(nodes.value) = 'ARRAY', '[]', '.' || child.key),
               child.value
        FROM nodes, json_each(if(nodes.value = '[]', '[null]', nodes.value)) AS child
        WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY')
    ),
    kinds AS (SELECT DISTINCT parent, path, nullif(json_type(value), 'NULL') AS kind FROM nodes),
    paths AS (
        SELECT parent, path, CASE
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN {INTEGER_TYPES}) THEN 'bigint'
            WHEN bool_and(kind IN {NUMBER_TYPES}) THEN 'double'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS field_type
        FROM kinds GROUP BY ALL
    ),
    reachable AS (
        FROM paths WHERE parent IS NULL
        UNION ALL
        SELECT paths.* FROM paths JOIN reachable ON paths.parent = reachable.path
        WHERE reachable.field_type IN ('struct', 'array')
    )
    SELECT path[2:] AS field_path, field_type FROM reachable WHERE parent IS NOT NULL
"""
