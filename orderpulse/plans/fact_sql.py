"""Reference SQL (DuckDB dialect) for the fact table, used to test the Spark
jobs against an independent formulation over the same stored tables.

The statements expect views named after the stored tables (order_history,
order_messages, customer_batches, products, industries) and give times as
naive UTC timestamps.
"""

# Current customers, bridge, parsed topic records, history headers and the
# fact rows, as common table expressions other statements build on.
FACT_CTES_SQL = r"""
cur AS (
    SELECT customer_id, company_name, specialized_industries, timezone('UTC', delivered_at) AS delivered_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY delivered_at DESC, specialized_industries DESC NULLS LAST, company_name DESC NULLS LAST
        ) AS rn
        FROM customer_batches
    ) WHERE rn = 1
),
bridge AS (
    SELECT customer_id, unnest(string_split(specialized_industries, ';')) AS industry
    FROM cur WHERE specialized_industries IS NOT NULL AND specialized_industries <> ''
),
msg_text AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, value,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS v
    FROM order_messages
),
msg_obj AS (
    SELECT *, coalesce(json_valid(v) AND json_type(v) = 'OBJECT', false) AS is_obj FROM msg_text
),
msg AS (
    SELECT "partition", "offset", arrival, value,
        CASE WHEN is_obj AND coalesce(json_type(v, '$.order_id'), 'NULL') <> 'NULL' THEN v ->> '$.order_id' END AS order_id,
        CASE WHEN is_obj AND coalesce(json_type(v, '$.customer_id'), 'NULL') <> 'NULL' THEN v ->> '$.customer_id' END AS customer_id,
        CASE WHEN is_obj AND json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(v ->> '$.amount' AS DOUBLE) END AS amount,
        CASE WHEN is_obj AND json_type(v, '$.order_lines') = 'ARRAY'
             THEN CAST(json_array_length(v, '$.order_lines') AS INTEGER) END AS line_count,
        CASE WHEN is_obj AND json_type(v, '$.timestamp') = 'VARCHAR' THEN v ->> '$.timestamp' END AS ts_text
    FROM msg_obj
),
msg_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
             THEN timezone('UTC', try_cast(
                 CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:?\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                 AS TIMESTAMPTZ)) END AS ts
    FROM msg
),
stream_headers AS (
    SELECT order_id, customer_id, amount, ts AS "timestamp", CAST(ts AS DATE) AS date, arrival, "partition", "offset"
    FROM msg_parsed
),
history_headers AS (
    SELECT order_id, customer_id, amount, timezone('UTC', "timestamp") AS "timestamp",
           CAST(timezone('UTC', "timestamp") AS DATE) AS date
    FROM (SELECT DISTINCT order_id, customer_id, order_lines, amount, "timestamp" FROM order_history)
),
facts AS (
    SELECT h.order_id, h.customer_id, h."timestamp", h.date, h.amount, b.industry
    FROM history_headers h JOIN bridge b ON h.customer_id = b.customer_id
    UNION ALL
    SELECT s.order_id, s.customer_id, s."timestamp", s.date, s.amount, b.industry
    FROM stream_headers s JOIN bridge b ON s.customer_id = b.customer_id
)
"""


def with_facts(body: str) -> str:
    """Prefix a statement with the fact-table CTEs."""
    return f"WITH {FACT_CTES_SQL.strip()}\n{body.strip()}"
