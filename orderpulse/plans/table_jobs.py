"""Jobs that maintain stored tables: baselines, restated daily totals, the
catalog table over the fact folders and its compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import baseline as B
from orderpulse.operators.customers import current_customers, customer_industry_map
from orderpulse.operators.enrich import matched_rows, message_headers
from orderpulse.plans.fact_sql import with_facts
from orderpulse.plans.facts import fact_store, facts, register_store
from orderpulse.plans.order_jobs import dedup_order_history
from orderpulse.plans.product_jobs import load_products
from orderpulse.session import ensure_utc, input_state, new_work_dir, path_exists, shared_root
from orderpulse.sources import catalog, tables

BASELINE_FIRST = dt.date(2025, 10, 1)
BASELINE_LAST = dt.date(2026, 1, 7)

_BASELINES: dict[tuple, str] = {}


def baseline_table(spark: SparkSession, base: str, first=BASELINE_FIRST, last=BASELINE_LAST, days: int = 30) -> str:
    """The stored baseline built from ``base``, once per application and set of parameters."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), input_state(spark, base), first, last, days)
    path = _BASELINES.get(key)
    if path is None or not path_exists(spark, path):
        path = new_work_dir(spark, "baseline")
        B.update_baseline(facts(spark, base), path, first, last, days)
        _BASELINES[key] = path
    return path


def upsert_daily_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Each industry's trailing 30-day totals and mean, one row per run date."""
    ensure_utc(spark)
    return B.read_baseline(spark, baseline_table(spark, base))


UPSERT_DAILY_BASELINE_SQL = with_facts(
    """
, runs AS (SELECT CAST(d AS DATE) AS as_of_date FROM range(DATE '2025-10-01', DATE '2026-01-08', INTERVAL 1 DAY) t(d))
SELECT r.as_of_date, f.industry, sum(f.amount) AS amount_sum, count(f.amount) AS amount_count,
    sum(f.amount) / count(f.amount) AS amount_avg
FROM runs r JOIN facts f ON f.date BETWEEN r.as_of_date - 30 AND r.as_of_date
GROUP BY r.as_of_date, f.industry
"""
)


def movers_from_baseline(
    spark: SparkSession, base: str, as_of=dt.datetime(2026, 1, 6, 23, 59, 59, 999999), hours: int = 24, k: int = 3
) -> DataFrame:
    """Top movers against the stored baseline of as_of's date."""
    ensure_utc(spark)
    baseline = B.read_baseline(spark, baseline_table(spark, base))
    return B.movers_vs_baseline(facts(spark, base), baseline, as_of, hours, k)


MOVERS_FROM_BASELINE_SQL = with_facts(
    """
, long AS (
    SELECT industry, avg(CAST(amount AS DECIMAL(38, 12))) AS long_avg FROM facts
    WHERE date BETWEEN DATE '2025-12-07' AND DATE '2026-01-06' GROUP BY industry
),
short AS (
    SELECT industry, avg(CAST(amount AS DECIMAL(38, 12))) AS short_avg FROM facts
    WHERE "timestamp" >= TIMESTAMP '2026-01-05 23:59:59.999999' AND "timestamp" <= TIMESTAMP '2026-01-06 23:59:59.999999'
    GROUP BY industry
)
SELECT industry, abs(long_avg - short_avg) AS difference FROM long JOIN short USING (industry)
ORDER BY difference DESC NULLS LAST, industry LIMIT 3
"""
)


def restate_late_orders(spark: SparkSession, base: str) -> DataFrame:
    """Recompute stored daily totals for the dates late records touched.

    The stored daily totals are first built from the fact table; the dates
    of fact rows coming from late records are then recomputed from all fact
    rows of those dates and overwrite only those date partitions.
    """
    ensure_utc(spark)
    fact_rows = facts(spark, base)
    totals_path = new_work_dir(spark, "daily-totals")
    B.store_daily_totals(B.daily_totals(fact_rows), totals_path)
    records = tables.order_messages(spark, base).withColumnRenamed("timestamp", "arrival")
    headers = message_headers(records, keep=["arrival"])
    industry_map = customer_industry_map(current_customers(tables.customer_batches(spark, base)))
    late = headers.where(F.col("date") < F.to_date("arrival"))
    dates = matched_rows(late, industry_map).select("date").distinct()
    restated = B.restated_totals(fact_rows, dates)
    B.store_daily_totals(restated, totals_path)
    return restated


RESTATE_LATE_ORDERS_SQL = with_facts(
    """
, late_dates AS (
    SELECT DISTINCT s.date FROM stream_headers s JOIN bridge b ON s.customer_id = b.customer_id
    WHERE s.date < CAST(s.arrival AS DATE)
)
SELECT date, industry, count(*) AS fact_rows, sum(amount) AS amount_sum, count(amount) AS amount_count
FROM facts WHERE date IN (SELECT date FROM late_dates) GROUP BY date, industry
"""
)


def register_order_table(spark: SparkSession, base: str, name: str = "order_industry") -> DataFrame:
    """Register the fact folders as a date-partitioned table and read it by name."""
    ensure_utc(spark)
    register_store(spark, name, fact_store(spark, base))
    return spark.sql(f"SELECT order_id, customer_id, `timestamp`, `date`, amount, industry FROM {name}")


REGISTER_ORDER_TABLE_SQL = with_facts("SELECT * FROM facts")


def compact_fact_partitions(
    spark: SparkSession, base: str, dates: list | None = None, files_per_date: int | None = None, name: str = "order_industry_compacted"
) -> DataFrame:
    """Rewrite closed date partitions into few files; return the table read after.

    By default every date before the latest one present is compacted, rows
    of the history and the stream folders alike.
    """
    ensure_utc(spark)
    table = register_store(spark, name, fact_store(spark, base))
    if dates is None:
        present = [r[0] for r in table.where(F.col("date").isNotNull()).select("date").distinct().collect()]
        latest = max(present) if present else None
        dates = [d for d in present if d < latest]
    catalog.compact_partitions(spark, name, dates, new_work_dir(spark, "compacted"), files_per_date)
    return spark.sql(f"SELECT order_id, customer_id, `timestamp`, `date`, amount, industry FROM {name}")


COMPACT_FACT_PARTITIONS_SQL = REGISTER_ORDER_TABLE_SQL


def create_dataset_tables(spark: SparkSession, base: str, format: str = "parquet", database: str = "default", location: str | None = None) -> DataFrame:
    """A catalog table for every data set, in a chosen storage format.

    Creates ``customers``, ``products``, ``industries``, ``order_history`` and
    ``orders`` (the order-industry rows, partitioned by date) in ``database``,
    or replaces their rows, and describes them as read back by name. Their
    files lie below ``location``, by default a folder in the shared working one.
    """
    ensure_utc(spark)
    location = location or f"{shared_root(spark)}/orderpulse/tables/{database}"
    data_sets = {
        "customers": current_customers(tables.customer_batches(spark, base)),
        "products": load_products(spark, base),
        "industries": tables.industries(spark, base),
        "order_history": dedup_order_history(spark, base),
        "orders": facts(spark, base),
    }
    for name, rows in data_sets.items():
        by_date = ["date"] if name == "orders" else None
        rows = rows.hint("rebalance", F.col("date")) if by_date else rows
        catalog.create_table(spark, f"{database}.{name}", rows, format, f"{location}/{name}", by_date)
    return catalog.describe_rows(spark, [f"{database}.{name}" for name in data_sets])
