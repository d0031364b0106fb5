"""Jobs over orders repaired for analysis, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.customers import canonical_customer_id
from orderpulse.operators import clean
from orderpulse.operators import customers as C
from orderpulse.operators import movers
from orderpulse.operators.messages import parse_records
from orderpulse.plans.fact_jobs import DEFAULT_AS_OF, ENRICH_ORDER_STREAM_SQL, enrich_order_stream
from orderpulse.plans.fact_sql import FACT_CTES_SQL
from orderpulse.plans.stream_jobs import ENRICH_WITH_CUSTOMER_REFRESH_SQL, enrich_with_customer_refresh
from orderpulse.session import ensure_utc, new_work_dir
from orderpulse.sources import tables
from orderpulse.sources.files import write_partitioned

CLEAN_ORDER_INDUSTRY = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def write_clean_orders(headers: DataFrame, deliveries: DataFrame, industries: DataFrame, clean_path: str, conflict_path: str) -> None:
    """Write the order-industry rows of sound orders, partitioned by date, and
    all distinct rows of the orders whose rows disagree."""
    known = deliveries.withColumn("customer_id", canonical_customer_id()).where(F.col("customer_id").isNotNull())
    customer_industries = C.normalized_industries(C.customer_bridge(C.current_customers(known)), industries)
    repaired = clean.repaired_orders(headers)
    orders = clean.orders_once(repaired).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitioned(clean.order_industries(orders.where("NOT conflict"), customer_industries), clean_path)
        conflicts = repaired.join(orders.where("conflict").select("order_id"), "order_id", "left_semi").distinct()
        conflicts.write.mode("overwrite").parquet(conflict_path)
    finally:
        orders.unpersist()


def clean_order_industries(spark: SparkSession, base: str) -> DataFrame:
    """Each order of history and live feed once, with repaired customer ids and
    canonical industry names; conflicting orders go to their own output."""
    ensure_utc(spark)
    fields = ["order_id", "customer_id", "amount", "timestamp"]
    headers = tables.order_history(spark, base).select(*fields).unionByName(parse_records(tables.order_messages(spark, base)).select(*fields))
    root = new_work_dir(spark, "clean-orders")
    write_clean_orders(headers, tables.customer_batches(spark, base), tables.industries(spark, base), f"{root}/orders", f"{root}/conflicts")
    return spark.read.schema(CLEAN_ORDER_INDUSTRY).parquet(f"{root}/orders").select(*CLEAN_ORDER_INDUSTRY.names)


_REPAIRED_ID = r"""CASE WHEN regexp_full_match(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '[0-9]{1,10}')
         THEN lpad(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), 10, '0') END"""

CLEAN_CTES_SQL = rf"""
{FACT_CTES_SQL.strip()},
repaired AS (
    SELECT DISTINCT order_id, {_REPAIRED_ID} AS customer_id, amount, "timestamp" FROM (
        SELECT order_id, customer_id, amount, timezone('UTC', "timestamp") AS "timestamp" FROM order_history
        UNION ALL SELECT order_id, customer_id, amount, ts FROM msg_parsed
    ) WHERE order_id IS NOT NULL
),
sound AS (SELECT * FROM repaired QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
sound_customers AS (
    SELECT * FROM (SELECT {_REPAIRED_ID} AS customer_id, company_name, specialized_industries, delivered_at FROM customer_batches)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY delivered_at DESC, specialized_industries DESC NULLS LAST, company_name DESC NULLS LAST) = 1
),
sound_industries AS (
    SELECT DISTINCT b.customer_id, i.industry
    FROM (SELECT customer_id, unnest(string_split(specialized_industries, ';')) AS item FROM sound_customers) b
    JOIN industries i ON lower(regexp_replace(b.item, '^\s+|\s+$', '', 'g')) = lower(i.industry)
),
clean AS (
    SELECT o.order_id, i.industry, customer_id, o."timestamp", CAST(o."timestamp" AS DATE) AS date, o.amount
    FROM sound o JOIN sound_industries i USING (customer_id)
)
"""

CLEAN_ORDER_INDUSTRIES_SQL = f"WITH {CLEAN_CTES_SQL.strip()} SELECT * FROM clean"


def explain_industry_movers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30, hours: int = 24, k: int = 3) -> DataFrame:
    """The customers behind the top industry movers of the cleaned orders."""
    return movers.mover_contributions(clean_order_industries(spark, base), as_of, days, hours, k)


EXPLAIN_INDUSTRY_MOVERS_SQL = f"""
WITH {CLEAN_CTES_SQL.strip()},
flagged AS (
    SELECT industry, customer_id, amount,
        date >= DATE '2025-12-08' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00' AS in_long,
        "timestamp" >= TIMESTAMP '2026-01-06 00:00:00' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00' AS in_short
    FROM clean
),
means AS (
    SELECT industry, count(amount) FILTER (WHERE in_long) AS long_n, count(amount) FILTER (WHERE in_short) AS short_n,
        abs(avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_long) - avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_short)) AS difference
    FROM flagged GROUP BY industry HAVING count(*) FILTER (WHERE in_long) > 0 AND count(*) FILTER (WHERE in_short) > 0
),
ranked AS (SELECT *, row_number() OVER (ORDER BY difference DESC NULLS LAST, industry) AS rank FROM means),
parts AS (
    SELECT CAST(r.rank AS INTEGER) AS rank, r.industry, f.customer_id,
        coalesce(sum(f.amount) FILTER (WHERE in_short), 0) / any_value(r.short_n) AS short_part,
        coalesce(sum(f.amount) FILTER (WHERE in_long), 0) / any_value(r.long_n) AS long_part
    FROM flagged f JOIN ranked r USING (industry)
    WHERE r.rank <= 3 AND r.difference IS NOT NULL AND f.amount IS NOT NULL AND (in_long OR in_short)
    GROUP BY r.rank, r.industry, f.customer_id
)
SELECT *, short_part - long_part AS contribution FROM parts
"""


def outdated_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Where live rows, matched to customers as known at arrival, no longer fit
    the current customers: the dates worth replaying."""
    return clean.differing_rows(enrich_with_customer_refresh(spark, base), enrich_order_stream(spark, base))


OUTDATED_FACT_ROWS_SQL = f"""
WITH stored AS ({ENRICH_WITH_CUSTOMER_REFRESH_SQL}),
present AS ({ENRICH_ORDER_STREAM_SQL}),
sides AS (
    SELECT order_id, customer_id, "timestamp", date, amount, industry, 1 AS old, 0 AS new FROM stored
    UNION ALL SELECT order_id, customer_id, "timestamp", date, amount, industry, 0, 1 FROM present
),
counted AS (SELECT date, industry, sum(old) AS old, sum(new) AS new FROM sides GROUP BY order_id, customer_id, "timestamp", date, amount, industry)
SELECT date, industry, sum(old), sum(new), sum(greatest(old - new, 0)), sum(greatest(new - old, 0))
FROM counted GROUP BY date, industry HAVING sum(abs(old - new)) > 0
"""
