"""Jobs over the order-industry fact table.

Each job takes the session and the folder holding the stored input tables,
builds (once per application) the fact table from them, and reads it by
location so that date filters prune partitions. Reference SQL for DuckDB
sits next to each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators import movers
from orderpulse.plans.fact_sql import with_facts
from orderpulse.plans.facts import fact_store, facts, read_fact_folder, read_stream_facts, read_unmatched
from orderpulse.session import ensure_utc

DEFAULT_AS_OF = dt.datetime(2026, 1, 7)


def backfill_order_history(spark: SparkSession, base: str) -> DataFrame:
    """The fact rows loaded from the order history."""
    ensure_utc(spark)
    return read_fact_folder(spark, fact_store(spark, base).history)


BACKFILL_ORDER_HISTORY_SQL = with_facts(
    """
SELECT h.order_id, h.customer_id, h."timestamp", h.date, h.amount, b.industry
FROM history_headers h JOIN bridge b ON h.customer_id = b.customer_id
"""
)


def enrich_order_stream(spark: SparkSession, base: str) -> DataFrame:
    """The fact rows the enrichment stream appended from the stored topic
    (with any replayed ranges replaced by their replay)."""
    ensure_utc(spark)
    return read_stream_facts(spark, fact_store(spark, base))


ENRICH_ORDER_STREAM_SQL = with_facts(
    """
SELECT s.order_id, s.customer_id, s."timestamp", s.date, s.amount, b.industry
FROM stream_headers s JOIN bridge b ON s.customer_id = b.customer_id
"""
)


def unmatched_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders of history and stream that matched no industry, with the reason."""
    ensure_utc(spark)
    return read_unmatched(spark, fact_store(spark, base))


UNMATCHED_ORDERS_SQL = with_facts(
    """
, unmatched AS (
    SELECT 'history' AS source, order_id, customer_id, "timestamp", amount FROM history_headers h
    WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.customer_id = h.customer_id)
    UNION ALL
    SELECT 'stream', order_id, customer_id, "timestamp", amount FROM stream_headers s
    WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.customer_id = s.customer_id)
)
SELECT u.source, u.order_id, u.customer_id, u."timestamp", u.amount,
    CASE WHEN u.customer_id IS NULL THEN 'no_customer_id'
         WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = u.customer_id) THEN 'unknown_customer'
         ELSE 'no_industry' END AS reason
FROM unmatched u
"""
)


def top_industry_movers(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30, hours: int = 24, k: int = 3
) -> DataFrame:
    """The k industries whose last-hours mean order amount differs most from
    their last-days mean."""
    ensure_utc(spark)
    return movers.top_industry_movers(facts(spark, base), as_of, days, hours, k)


_WINDOWS = """
, flagged AS (
    SELECT industry, amount,
        date >= DATE '2025-12-08' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00' AS in_long,
        "timestamp" >= TIMESTAMP '2026-01-06 00:00:00' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00' AS in_short
    FROM facts
),
averages AS (
    SELECT industry,
        count(*) FILTER (WHERE in_long) AS long_rows,
        avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_long) AS long_avg,
        count(*) FILTER (WHERE in_short) AS short_rows,
        avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_short) AS short_avg,
        abs(avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_long) - avg(CAST(amount AS DECIMAL(38, 12))) FILTER (WHERE in_short)) AS difference
    FROM flagged WHERE in_long OR in_short GROUP BY industry
)
"""

TOP_INDUSTRY_MOVERS_SQL = with_facts(
    _WINDOWS
    + """
SELECT industry, difference FROM averages WHERE long_rows > 0 AND short_rows > 0
ORDER BY difference DESC NULLS LAST, industry ASC LIMIT 3
"""
)


def industry_window_averages(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30, hours: int = 24
) -> DataFrame:
    """Both window means, their row counts and the gap, for every industry."""
    ensure_utc(spark)
    return movers.industry_window_averages(facts(spark, base), as_of, days, hours)


INDUSTRY_WINDOW_AVERAGES_SQL = with_facts(_WINDOWS + "SELECT * FROM averages")


def industry_daily_rollup_frame(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.groupBy("date", "industry").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("amount_sum"),
    )


def industry_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows, counted amounts and amount sum per date and industry."""
    ensure_utc(spark)
    return industry_daily_rollup_frame(facts(spark, base))


INDUSTRY_DAILY_ROLLUP_SQL = with_facts(
    """
SELECT date, industry, count(*) AS fact_rows, count(amount) AS amount_count, sum(amount) AS amount_sum
FROM facts GROUP BY date, industry
"""
)


def industry_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Hourly fact rows and amounts per industry, for dashboards."""
    ensure_utc(spark)
    f = facts(spark, base).where(F.col("timestamp").isNotNull())
    agg = f.groupBy("industry", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("amount").alias("amount_count"), F.sum("amount").alias("amount_sum")
    )
    return agg.withColumn(
        "amount_avg", F.when(F.col("amount_count") > 0, F.col("amount_sum") / F.col("amount_count"))
    )


INDUSTRY_HOURLY_VOLUME_SQL = with_facts(
    """
SELECT industry, date_trunc('hour', "timestamp") AS hour_start, count(*) AS fact_rows,
       count(amount) AS amount_count, sum(amount) AS amount_sum, sum(amount) / count(amount) AS amount_avg
FROM facts WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
)


def industry_daily_change(spark: SparkSession, base: str) -> DataFrame:
    """Each industry's daily mean amount against its previous day with orders."""
    ensure_utc(spark)
    daily = industry_daily_rollup_frame(facts(spark, base)).where(F.col("date").isNotNull())
    daily = daily.withColumn(
        "amount_avg", F.when(F.col("amount_count") > 0, F.col("amount_sum") / F.col("amount_count"))
    )
    w = Window.partitionBy("industry").orderBy("date")
    out = daily.select(
        "industry",
        "date",
        "amount_avg",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("amount_avg").over(w).alias("prev_avg"),
    )
    return out.withColumn("change", F.col("amount_avg") - F.col("prev_avg"))


INDUSTRY_DAILY_CHANGE_SQL = with_facts(
    """
, daily AS (
    SELECT industry, date, sum(amount) / count(amount) AS amount_avg
    FROM facts WHERE date IS NOT NULL GROUP BY industry, date
)
SELECT industry, date, amount_avg,
    lag(date) OVER (PARTITION BY industry ORDER BY date) AS prev_date,
    lag(amount_avg) OVER (PARTITION BY industry ORDER BY date) AS prev_avg,
    amount_avg - lag(amount_avg) OVER (PARTITION BY industry ORDER BY date) AS change
FROM daily
"""
)


def top_movers_daily_backtest(
    spark: SparkSession,
    base: str,
    first: dt.date = dt.date(2025, 11, 1),
    last: dt.date = dt.date(2026, 1, 7),
    days: int = 30,
    hours: int = 24,
    k: int = 3,
) -> DataFrame:
    """The top-movers ranking replayed at midnight of every date."""
    ensure_utc(spark)
    return movers.movers_backtest(facts(spark, base), first, last, days, hours, k)


TOP_MOVERS_DAILY_BACKTEST_SQL = with_facts(
    """
, days AS (SELECT CAST(d AS TIMESTAMP) AS as_of FROM range(DATE '2025-11-01', DATE '2026-01-08', INTERVAL 1 DAY) t(d)),
scored AS (
    SELECT d.as_of, f.industry,
        count(*) FILTER (WHERE f.date >= CAST(d.as_of AS DATE) - 30) AS long_rows,
        count(*) FILTER (WHERE f."timestamp" >= d.as_of - INTERVAL 24 HOUR) AS short_rows,
        abs(avg(CAST(f.amount AS DECIMAL(38, 12))) FILTER (WHERE f.date >= CAST(d.as_of AS DATE) - 30)
            - avg(CAST(f.amount AS DECIMAL(38, 12))) FILTER (WHERE f."timestamp" >= d.as_of - INTERVAL 24 HOUR)) AS difference
    FROM days d JOIN facts f ON f."timestamp" <= d.as_of
        AND (f.date >= CAST(d.as_of AS DATE) - 30 OR f."timestamp" >= d.as_of - INTERVAL 24 HOUR)
    GROUP BY d.as_of, f.industry
),
ranked AS (
    SELECT as_of, industry, difference,
        row_number() OVER (PARTITION BY as_of ORDER BY difference DESC NULLS LAST, industry) AS rank
    FROM scored WHERE long_rows > 0 AND short_rows > 0
)
SELECT as_of, CAST(rank AS INTEGER) AS rank, industry, difference FROM ranked WHERE rank <= 3
"""
)


def sliding_24h_industry_avg(
    spark: SparkSession,
    base: str,
    first_end: dt.datetime = dt.datetime(2025, 12, 31, 1),
    last_end: dt.datetime = dt.datetime(2026, 1, 7),
    hours: int = 24,
) -> DataFrame:
    """For every hour of the live week, each industry's mean amount over the
    24 hours ending then."""
    ensure_utc(spark)
    return movers.sliding_hourly_averages(facts(spark, base), first_end, last_end, hours)


SLIDING_24H_INDUSTRY_AVG_SQL = with_facts(
    """
, ends AS (SELECT e AS window_end FROM range(TIMESTAMP '2025-12-31 01:00:00', TIMESTAMP '2026-01-07 00:00:01', INTERVAL 1 HOUR) t(e))
SELECT e.window_end, f.industry, count(*) AS "rows", avg(f.amount) AS amount_avg
FROM ends e JOIN facts f ON f."timestamp" >= e.window_end - INTERVAL 24 HOUR AND f."timestamp" <= e.window_end
GROUP BY e.window_end, f.industry
"""
)
