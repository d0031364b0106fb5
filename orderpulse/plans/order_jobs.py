"""Jobs over orders: de-duplicated history, lines, customers' order reports,
export and publishing. Reference SQL for DuckDB sits next to each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.windows import as_instant, ts_literal
from orderpulse.operators import customers as C
from orderpulse.operators import orders as O
from orderpulse.operators.enrich import message_headers, versioned_rows
from orderpulse.plans.customer_jobs import CUSTOMER_HISTORY_SCD_SQL
from orderpulse.plans.fact_sql import FACT_CTES_SQL
from orderpulse.plans.facts import FactStore, backfill_history_point_in_time, read_fact_folder
from orderpulse import schemas
from orderpulse.session import ensure_utc, input_state, new_work_dir, path_exists
from orderpulse.sources import kafka, tables
from orderpulse.sources.files import read_orders_jsonl, write_orders_jsonl

DEFAULT_AS_OF = dt.datetime(2026, 1, 7)


_DEDUP: dict[tuple[str, ...], str] = {}


def dedup_table(spark: SparkSession, base: str) -> str:
    """The de-duplicated history and its conflicts, written once per
    application below the shared working root (``clean/``, ``conflicts/``);
    the order reports all read it instead of de-duplicating again."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), input_state(spark, base))
    root = _DEDUP.get(key)
    if root is None or not path_exists(spark, f"{root}/conflicts"):
        root = new_work_dir(spark, "dedup")
        clean, conflicts = O.dedup_orders(tables.order_history(spark, base))
        clean.write.parquet(f"{root}/clean")
        conflicts.write.parquet(f"{root}/conflicts")
        _DEDUP[key] = root
    return root


def dedup_orders(spark: SparkSession, base: str) -> DataFrame:
    """The stored de-duplicated history (one row per consistent order)."""
    return spark.read.schema(schemas.ORDER).parquet(f"{dedup_table(spark, base)}/clean")


def dedup_order_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per order id; orders whose copies disagree are set aside."""
    ensure_utc(spark)
    return dedup_orders(spark, base)


def dedup_order_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """All rows of order ids whose copies disagree."""
    ensure_utc(spark)
    return spark.read.schema(schemas.ORDER).parquet(f"{dedup_table(spark, base)}/conflicts")


_DEDUP_CTE = """
h AS (SELECT order_id, customer_id, order_lines, amount, timezone('UTC', "timestamp") AS "timestamp"
      FROM order_history WHERE order_id IS NOT NULL),
hd AS (SELECT DISTINCT * FROM h),
dedup AS (SELECT * FROM hd WHERE order_id IN (SELECT order_id FROM hd GROUP BY order_id HAVING count(*) = 1))
"""

DEDUP_ORDER_HISTORY_SQL = f"WITH {_DEDUP_CTE} SELECT * FROM dedup"

_LINES_CTE = (
    _DEDUP_CTE
    + """,
lines AS (
    SELECT order_id, CAST(generate_subscripts(order_lines, 1) AS INTEGER) AS line_no, customer_id, "timestamp",
           unnest(order_lines) AS l
    FROM dedup
),
flat AS (
    SELECT order_id, line_no, customer_id, "timestamp", l.product_id AS product_id, l.volume AS volume,
           l.price AS price, l.volume * l.price AS line_amount
    FROM lines
)
"""
)


def order_lines_flat(spark: SparkSession, base: str) -> DataFrame:
    """One row per line of the de-duplicated orders."""
    ensure_utc(spark)
    return O.order_lines_flat(dedup_orders(spark, base))


ORDER_LINES_FLAT_SQL = f"WITH {_LINES_CTE} SELECT * FROM flat"


def order_amount_check(spark: SparkSession, base: str) -> DataFrame:
    """Stated order amounts against the totals of their lines."""
    ensure_utc(spark)
    return O.amount_check(tables.order_history(spark, base))


ORDER_AMOUNT_CHECK_SQL = """
WITH t AS (
    SELECT order_id, amount,
        CASE WHEN order_lines IS NULL THEN NULL
             WHEN len(order_lines) = 0 THEN 0.0
             ELSE list_reduce(list_prepend(0.0::DOUBLE, list_transform(order_lines, lambda x: x.volume * x.price)),
                              lambda a, b: a + b) END AS computed_amount
    FROM order_history WHERE order_id IS NOT NULL
)
SELECT order_id, amount, computed_amount, abs(amount - computed_amount) > 0.01 AS mismatch FROM t
"""


def order_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders counted by their number of lines."""
    ensure_utc(spark)
    return O.size_distribution(dedup_orders(spark, base))


ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH {_DEDUP_CTE}
SELECT CAST(len(order_lines) AS INTEGER) AS line_count, count(*) AS orders
FROM dedup WHERE order_lines IS NOT NULL GROUP BY 1
"""


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and order amount per UTC day, each order counted once."""
    ensure_utc(spark)
    return O.daily_revenue(dedup_orders(spark, base))


DAILY_REVENUE_SQL = f"""
WITH {_DEDUP_CTE}
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS orders, count(amount) AS amount_count, sum(amount) AS amount_sum
FROM dedup WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def customer_order_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's order count, amounts and first and last order time."""
    ensure_utc(spark)
    return O.customer_order_stats(dedup_orders(spark, base))


_STATS_CTE = (
    _DEDUP_CTE
    + """,
stats AS (
    SELECT customer_id, count(*) AS orders, count(amount) AS amount_count, sum(amount) AS amount_sum,
           avg(amount) AS amount_avg, min("timestamp") AS first_order, max("timestamp") AS last_order
    FROM dedup WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""
)

CUSTOMER_ORDER_STATS_SQL = f"WITH {_STATS_CTE} SELECT * FROM stats"


def top_customers_by_amount(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k customers with the largest total order amount."""
    ensure_utc(spark)
    return O.top_customers(O.customer_order_stats(dedup_orders(spark, base)), k)


TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
WITH {_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY amount_sum DESC, customer_id) AS INTEGER) AS rank, customer_id, amount_sum, orders
FROM stats WHERE amount_sum IS NOT NULL ORDER BY rank LIMIT 10
"""


def all_orders(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated history orders plus every parsed topic record."""
    history = dedup_orders(spark, base).select("order_id", "customer_id", "amount", "timestamp")
    stream = message_headers(tables.order_messages(spark, base)).select("order_id", "customer_id", "amount", "timestamp")
    return history.unionByName(stream)


_ALL_ORDERS_CTE = (
    FACT_CTES_SQL.strip()
    + ",\n"
    + _DEDUP_CTE
    + """,
all_orders AS (
    SELECT order_id, customer_id, amount, "timestamp" FROM dedup
    UNION ALL SELECT order_id, customer_id, amount, "timestamp" FROM stream_headers
)
"""
)


def customer_first_order(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's first order across history and live feed."""
    ensure_utc(spark)
    return O.first_orders(all_orders(spark, base))


CUSTOMER_FIRST_ORDER_SQL = f"""
WITH {_ALL_ORDERS_CTE}
SELECT customer_id, min("timestamp") AS first_order,
    arg_min(order_id, ("timestamp", order_id)) AS first_order_id, count(DISTINCT order_id) AS orders
FROM all_orders WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY customer_id
"""


def inactive_customers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Current customers without an order in the trailing days, with their
    last order time at or before as_of."""
    ensure_utc(spark)
    as_of = as_instant(as_of)
    upper = ts_literal(as_of)
    lower = ts_literal(as_of - dt.timedelta(days=days))
    orders = all_orders(spark, base).where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.max(F.when(F.col("timestamp") <= upper, F.col("timestamp"))).alias("last_order"),
        F.max((F.col("timestamp") >= lower) & (F.col("timestamp") <= upper)).alias("active"),
    )
    current = C.current_customers(tables.customer_batches(spark, base)).select("customer_id")
    joined = current.join(per_customer, "customer_id", "left")
    return joined.where(F.col("active").isNull() | ~F.col("active")).select("customer_id", "last_order")


INACTIVE_CUSTOMERS_SQL = f"""
WITH {_ALL_ORDERS_CTE}
SELECT c.customer_id,
    (SELECT max(o."timestamp") FROM all_orders o
     WHERE o.customer_id = c.customer_id AND o."timestamp" <= TIMESTAMP '2026-01-07 00:00:00') AS last_order
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM all_orders o WHERE o.customer_id = c.customer_id
                  AND o."timestamp" BETWEEN TIMESTAMP '2025-12-08 00:00:00' AND TIMESTAMP '2026-01-07 00:00:00')
"""


def orders_before_customer_known(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed before their customer's first delivery."""
    ensure_utc(spark)
    orders = all_orders(spark, base).where(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    first = tables.customer_batches(spark, base).groupBy("customer_id").agg(
        F.min("delivered_at").alias("first_delivered")
    )
    early = orders.join(first, "customer_id").where(F.col("first_delivered") > F.col("timestamp"))
    one = early.groupBy("order_id").agg(F.min(F.struct("timestamp", "customer_id", "first_delivered")).alias("o"))
    gap = F.floor((F.unix_micros("o.first_delivered") - F.unix_micros("o.timestamp")) / F.lit(1000000))
    return one.select(
        "order_id",
        F.col("o.customer_id").alias("customer_id"),
        F.col("o.timestamp").alias("timestamp"),
        F.col("o.first_delivered").alias("first_delivered"),
        gap.cast("bigint").alias("gap_seconds"),
    )


ORDERS_BEFORE_CUSTOMER_KNOWN_SQL = f"""
WITH {_ALL_ORDERS_CTE},
first AS (SELECT customer_id, timezone('UTC', min(delivered_at)) AS first_delivered FROM customer_batches GROUP BY customer_id),
early AS (
    SELECT DISTINCT o.order_id, o.customer_id, o."timestamp", f.first_delivered
    FROM all_orders o JOIN first f USING (customer_id)
    WHERE o.order_id IS NOT NULL AND o."timestamp" IS NOT NULL AND f.first_delivered > o."timestamp"
)
SELECT order_id, customer_id, "timestamp", first_delivered,
    CAST(floor((epoch_us(first_delivered) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS gap_seconds
FROM early
"""


def orders_with_customer_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the customer version valid when it was placed."""
    ensure_utc(spark)
    orders = dedup_orders(spark, base).select("order_id", "customer_id", "timestamp")
    versions = C.customer_versions(tables.customer_batches(spark, base))
    return versioned_rows(orders, versions).select(
        "order_id", "customer_id", "timestamp", "company_name", "specialized_industries", "valid_from"
    )


def backfill_point_in_time(spark: SparkSession, base: str) -> DataFrame:
    """The history loaded with each order's industries as of its time."""
    ensure_utc(spark)
    store = FactStore(new_work_dir(spark, "facts-point-in-time"))
    backfill_history_point_in_time(
        tables.order_history(spark, base), tables.customer_batches(spark, base), store.history, store.history_unmatched
    )
    return read_fact_folder(spark, store.history)


def export_orders_jsonl(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the history's orders as JSON lines and read the folder back."""
    ensure_utc(spark)
    target = target or new_work_dir(spark, "orders-jsonl")
    orders = tables.order_history(spark, base).where(F.col("order_id").isNotNull())
    write_orders_jsonl(orders, target)
    return read_orders_jsonl(spark, target)


EXPORT_ORDERS_JSONL_SQL = """
SELECT order_id, customer_id, order_lines, amount, timezone('UTC', "timestamp") AS "timestamp"
FROM order_history WHERE order_id IS NOT NULL
"""


def publish_orders_to_topic(spark: SparkSession, base: str, topic: str = "orders", servers: str | None = None) -> DataFrame:
    """The history's orders as keyless UTF-8 JSON topic records; with
    ``servers`` they are also delivered to the topic."""
    ensure_utc(spark)
    orders = tables.order_history(spark, base).where(F.col("order_id").isNotNull())
    records = kafka.order_records(orders, topic)
    if servers:
        kafka.publish(records, servers, topic)
    return records


ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH {_DEDUP_CTE}, versions AS ({CUSTOMER_HISTORY_SCD_SQL})
SELECT d.order_id, d.customer_id, d."timestamp", v.company_name, v.specialized_industries, v.valid_from
FROM dedup d LEFT JOIN versions v ON d.customer_id = v.customer_id
    AND v.valid_from <= d."timestamp" AND (v.valid_to IS NULL OR d."timestamp" < v.valid_to)
"""

BACKFILL_POINT_IN_TIME_SQL = f"""
WITH {FACT_CTES_SQL.strip()}, versions AS ({CUSTOMER_HISTORY_SCD_SQL})
SELECT h.order_id, h.customer_id, h."timestamp", h.date, h.amount,
    unnest(string_split(v.specialized_industries, ';')) AS industry
FROM history_headers h JOIN versions v ON h.customer_id = v.customer_id
    AND v.valid_from <= h."timestamp" AND (v.valid_to IS NULL OR h."timestamp" < v.valid_to)
WHERE v.specialized_industries IS NOT NULL AND v.specialized_industries <> ''
"""

DEDUP_ORDER_CONFLICTS_SQL = f"""
WITH {_DEDUP_CTE}
SELECT order_id, customer_id, order_lines, amount, "timestamp" FROM h
WHERE order_id IN (SELECT order_id FROM hd GROUP BY order_id HAVING count(*) > 1)
"""
