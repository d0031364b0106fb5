"""The building blocks of the enrichment and ranking, each run on its own
over the stored tables.

Each function applies one operator to the inputs under ``base`` with the
defaults of the full jobs (as_of 2026-01-07 00:00 UTC, 30 days, 24 hours,
top 3), so every step of the pipeline can be inspected and tested alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.customers import has_industries, split_industries
from orderpulse.functions.orders import decode_payload, order_amount, order_date, parse_order, serialize_order
from orderpulse.functions.sums import exact_mean
from orderpulse.functions.windows import days_cutoff, hours_cutoff, ts_literal
from orderpulse.operators import customers as C
from orderpulse.operators import movers as M
from orderpulse.operators.enrich import message_headers
from orderpulse.operators.generate import contiguous_index
from orderpulse.operators.messages import validate_records
from orderpulse.operators.orders import dedup_orders
from orderpulse.plans.customer_jobs import CURRENT_CUSTOMERS_SQL
from orderpulse.plans.fact_sql import with_facts
from orderpulse.plans.facts import fact_store, facts, read_fact_folder, register_store
from orderpulse.session import ensure_utc, new_work_dir
from orderpulse.sources import kafka, tables
from orderpulse.sources.files import read_csv_text, read_orders_jsonl, write_csv, write_orders_jsonl
from orderpulse.streaming.enrich import static_industry_map

AS_OF = dt.datetime(2026, 1, 7)
DAYS, HOURS, K = 30, 24, 3


def _current(spark: SparkSession, base: str) -> DataFrame:
    return C.current_customers(tables.customer_batches(spark, base))


def csv_scan_typed(spark: SparkSession, base: str) -> DataFrame:
    """Customer deliveries written as CSV and read back with every field as
    text, bound by header name. CSV has no NULL: empty fields read back as
    NULL."""
    ensure_utc(spark)
    path = new_work_dir(spark, "customers-csv")
    deliveries = tables.customer_batches(spark, base).select("company_name", "customer_id", "specialized_industries")
    write_csv(deliveries, path)
    return read_csv_text(spark, path, ["customer_id", "company_name", "specialized_industries"], line_breaks=True)


def kafka_source(spark: SparkSession, base: str) -> DataFrame:
    """The stored topic read as a stream of records and drained to a table."""
    ensure_utc(spark)
    root = new_work_dir(spark, "topic-copy")
    query = (
        tables.stream_table(spark, base, "order_messages")
        .writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/records")


def parquet_stream_sink(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment stream's date-partitioned Parquet output."""
    ensure_utc(spark)
    return read_fact_folder(spark, fact_store(spark, base).stream)


def external_table(spark: SparkSession, base: str) -> DataFrame:
    """The fact folders registered as a date-partitioned external table."""
    ensure_utc(spark)
    return register_store(spark, "order_industry", fact_store(spark, base))


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The registered fact table read by name through SQL."""
    external_table(spark, base)
    return spark.sql("SELECT order_id, customer_id, `timestamp`, `date`, amount, industry FROM order_industry")


def jsonl_sink(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated orders written as JSON lines and read back."""
    ensure_utc(spark)
    path = new_work_dir(spark, "orders-jsonl")
    write_orders_jsonl(dedup_orders(tables.order_history(spark, base))[0], path)
    return read_orders_jsonl(spark, path)


def kafka_sink(spark: SparkSession, base: str) -> DataFrame:
    """The history's orders as the keyless JSON records a topic receives."""
    ensure_utc(spark)
    return kafka.order_records(tables.order_history(spark, base).where(F.col("order_id").isNotNull()))


def customers_with_industries(spark: SparkSession, base: str) -> DataFrame:
    """Current customers whose industry list is not NULL."""
    ensure_utc(spark)
    return _current(spark, base).where(F.col("specialized_industries").isNotNull())


def order_headers(spark: SparkSession, base: str) -> DataFrame:
    """Order header fields and event date of every topic record."""
    ensure_utc(spark)
    return message_headers(tables.order_messages(spark, base))


def matched_orders(spark: SparkSession, base: str) -> DataFrame:
    """All fact rows (history and stream)."""
    ensure_utc(spark)
    return facts(spark, base)


def trailing_days(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows of the long window: dated from as_of's date minus 30 days,
    stamped at or before as_of."""
    ensure_utc(spark)
    return facts(spark, base).where(
        (F.col("date") >= days_cutoff(AS_OF, DAYS))
        & (F.col("date") <= F.lit(AS_OF.date()))
        & (F.col("timestamp") <= ts_literal(AS_OF))
    )


def trailing_hours(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows of the short window: the 24 hours up to as_of."""
    ensure_utc(spark)
    lo = AS_OF - dt.timedelta(hours=HOURS)
    return facts(spark, base).where(
        (F.col("date") >= F.lit(lo.date()))
        & (F.col("date") <= F.lit(AS_OF.date()))
        & (F.col("timestamp") >= hours_cutoff(AS_OF, HOURS))
        & (F.col("timestamp") <= ts_literal(AS_OF))
    )


def join_order_industries(spark: SparkSession, base: str) -> DataFrame:
    """Topic order headers left-joined to the customer bridge: one row per
    industry, NULL industry when none matched."""
    ensure_utc(spark)
    bridge = C.customer_bridge(_current(spark, base))
    return message_headers(tables.order_messages(spark, base)).join(bridge, "customer_id", "left")


def join_window_averages(spark: SparkSession, base: str) -> DataFrame:
    """Long and short window means joined per industry (inner join)."""
    ensure_utc(spark)
    long = industry_avg_30d(spark, base).withColumnRenamed("amount_avg", "history_avg")
    short = industry_avg_24h(spark, base).withColumnRenamed("amount_avg", "recent_avg")
    return long.join(short, "industry", "inner")


def industry_avg_30d(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount per industry over the long window."""
    return trailing_days(spark, base).groupBy("industry").agg(exact_mean("amount").alias("amount_avg"))


def industry_avg_24h(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount per industry over the short window."""
    return trailing_hours(spark, base).groupBy("industry").agg(exact_mean("amount").alias("amount_avg"))


def order_amount_job(spark: SparkSession, base: str) -> DataFrame:
    """Each history order's total recomputed from its lines."""
    ensure_utc(spark)
    return tables.order_history(spark, base).select("order_id", order_amount("order_lines").alias("amount"))


def top_k_by_difference(spark: SparkSession, base: str) -> DataFrame:
    """The three industries with the largest gap between the window means."""
    return M.rank_movers(M.industry_window_averages(facts(spark, base), AS_OF, DAYS, HOURS), K)


def split_industries_job(spark: SparkSession, base: str) -> DataFrame:
    """Each current customer's industry list split on ';' as delivered."""
    ensure_utc(spark)
    return _current(spark, base).where(has_industries()).select("customer_id", split_industries().alias("industries"))


def explode_industries(spark: SparkSession, base: str) -> DataFrame:
    """One row per current customer and listed industry item."""
    ensure_utc(spark)
    return C.customer_bridge(_current(spark, base))


def decode_payload_job(spark: SparkSession, base: str) -> DataFrame:
    """Every record's value as UTF-8 text."""
    return tables.order_messages(spark, base).select("partition", "offset", decode_payload("value").alias("payload"))


def parse_order_json(spark: SparkSession, base: str) -> DataFrame:
    """Every record's payload parsed into the order struct, flattened."""
    ensure_utc(spark)
    parsed = tables.order_messages(spark, base).select("partition", "offset", parse_order(decode_payload("value")).alias("o"))
    return parsed.select("partition", "offset", "o.*")


def order_date_job(spark: SparkSession, base: str) -> DataFrame:
    """The UTC event date of every history order."""
    ensure_utc(spark)
    return tables.order_history(spark, base).select("order_id", "timestamp", order_date("timestamp").alias("date"))


def days_cutoff_job(spark: SparkSession, base: str) -> DataFrame:
    """The first date of the long window for every date with fact rows."""
    ensure_utc(spark)
    dates = facts(spark, base).where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select("date", F.date_sub("date", DAYS).alias("cutoff"))


def hours_cutoff_job(spark: SparkSession, base: str) -> DataFrame:
    """The start of the short window ending at every record's arrival."""
    ensure_utc(spark)
    records = tables.order_messages(spark, base)
    return records.select(
        "partition", "offset", "timestamp", (F.col("timestamp") - F.make_dt_interval(hours=F.lit(HOURS))).alias("cutoff")
    )


def abs_difference(spark: SparkSession, base: str) -> DataFrame:
    """The unsigned gap between the window means of every industry."""
    return join_window_averages(spark, base).select(
        "industry", F.abs(F.col("history_avg") - F.col("recent_avg")).alias("difference")
    )


def serialize_order_json(spark: SparkSession, base: str) -> DataFrame:
    """Every history order encoded as one JSON object."""
    ensure_utc(spark)
    return tables.order_history(spark, base).select("order_id", serialize_order().alias("json"))


def validate_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record validated: typed values or the reason it failed."""
    ensure_utc(spark)
    return validate_records(tables.order_messages(spark, base))


def checkpointed_resume(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment stream run twice on one checkpoint: the second run adds
    no rows, so the output equals a single run."""
    ensure_utc(spark)
    from orderpulse.streaming.enrich import run_enrich_stored_topic

    root = new_work_dir(spark, "resume")
    industry_map = static_industry_map(spark, tables.customer_batches(spark, base))
    for _ in range(2):
        run_enrich_stored_topic(spark, base, f"{root}/facts", f"{root}/unmatched", f"{root}/_checkpoint", industry_map)
    return read_fact_folder(spark, f"{root}/facts")


def enrichment_pipeline(spark: SparkSession, base: str) -> DataFrame:
    """The full enrichment: history backfill plus the drained topic stream."""
    ensure_utc(spark)
    return facts(spark, base)


def generate_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of a seeded generated history, flattened with positions."""
    from orderpulse.operators.generate import generate_orders
    from orderpulse.operators.products import typed_catalog

    ensure_utc(spark)
    orders = generate_orders(
        _current(spark, base).where(F.col("customer_id").isNotNull()),
        typed_catalog(tables.products(spark, base)),
        dt.date(2025, 10, 1),
        dt.date(2025, 10, 31),
    )
    return orders.select("order_id", F.posexplode("order_lines").alias("pos", "line")).select(
        "order_id", (F.col("pos") + 1).alias("line_no"), "line.*"
    )


def dedup_batch(spark: SparkSession, base: str) -> DataFrame:
    """Customer deliveries reduced to one row per customer and delivery with
    a deterministic survivor."""
    ensure_utc(spark)
    return C.delivery_choices(tables.customer_batches(spark, base))


def indexed_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current customers numbered 0..n-1 by id (the draw index of generation)."""
    ensure_utc(spark)
    return contiguous_index(_current(spark, base).select("customer_id"), ["customer_id"], "idx")


# Reference SQL (DuckDB) for the building blocks whose result is exact.

# CSV has no NULL: an empty field, quoted or not, reads back as NULL.
CSV_SCAN_TYPED_SQL = """
SELECT nullif(customer_id, '') AS customer_id, nullif(company_name, '') AS company_name,
    nullif(specialized_industries, '') AS specialized_industries
FROM customer_batches
"""

KAFKA_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM order_messages
"""

CUSTOMERS_WITH_INDUSTRIES_SQL = f"SELECT * FROM ({CURRENT_CUSTOMERS_SQL}) WHERE specialized_industries IS NOT NULL"

ORDER_HEADERS_SQL = with_facts(
    """SELECT order_id, customer_id, amount, "timestamp", date FROM stream_headers"""
)

MATCHED_ORDERS_SQL = with_facts("SELECT * FROM facts")

TRAILING_DAYS_SQL = with_facts(
    """SELECT * FROM facts WHERE date >= DATE '2025-12-08' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00'"""
)

TRAILING_HOURS_SQL = with_facts(
    """SELECT * FROM facts
    WHERE "timestamp" >= TIMESTAMP '2026-01-06 00:00:00' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00'"""
)

JOIN_ORDER_INDUSTRIES_SQL = with_facts(
    """SELECT s.customer_id, s.order_id, s.amount, s."timestamp", s.date, b.industry
    FROM stream_headers s LEFT JOIN bridge b ON s.customer_id = b.customer_id"""
)

_AVG_30D = """SELECT industry, avg(amount) AS amount_avg FROM facts
    WHERE date >= DATE '2025-12-08' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00' GROUP BY industry"""
_AVG_24H = """SELECT industry, avg(amount) AS amount_avg FROM facts
    WHERE "timestamp" >= TIMESTAMP '2026-01-06 00:00:00' AND "timestamp" <= TIMESTAMP '2026-01-07 00:00:00'
    GROUP BY industry"""

INDUSTRY_AVG_30D_SQL = with_facts(_AVG_30D)
INDUSTRY_AVG_24H_SQL = with_facts(_AVG_24H)
JOIN_WINDOW_AVERAGES_SQL = with_facts(
    f"""SELECT l.industry, l.amount_avg AS history_avg, s.amount_avg AS recent_avg
    FROM ({_AVG_30D}) l JOIN ({_AVG_24H}) s ON l.industry = s.industry"""
)
ABS_DIFFERENCE_SQL = with_facts(
    f"""SELECT l.industry, abs(l.amount_avg - s.amount_avg) AS difference
    FROM ({_AVG_30D}) l JOIN ({_AVG_24H}) s ON l.industry = s.industry"""
)

ORDER_AMOUNT_SQL = """
SELECT order_id,
    CASE WHEN order_lines IS NULL THEN NULL WHEN len(order_lines) = 0 THEN 0.0
         ELSE list_reduce(list_prepend(0.0::DOUBLE, list_transform(order_lines, lambda x: x.volume * x.price)),
                          lambda a, b: a + b) END AS amount
FROM order_history
"""

SPLIT_INDUSTRIES_SQL = f"""
SELECT customer_id, string_split(specialized_industries, ';') AS industries
FROM ({CURRENT_CUSTOMERS_SQL}) WHERE specialized_industries IS NOT NULL AND specialized_industries <> ''
"""

DECODE_PAYLOAD_SQL = """SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS payload
FROM order_messages"""

ORDER_DATE_SQL = """SELECT order_id, timezone('UTC', "timestamp") AS "timestamp",
    CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM order_history"""

DAYS_CUTOFF_SQL = with_facts("SELECT DISTINCT date, date - 30 AS cutoff FROM facts WHERE date IS NOT NULL")

HOURS_CUTOFF_SQL = """SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
    timezone('UTC', "timestamp") - INTERVAL 24 HOUR AS cutoff FROM order_messages"""

DEDUP_BATCH_SQL = """
SELECT customer_id, company_name, specialized_industries, timezone('UTC', delivered_at) AS delivered_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, delivered_at
        ORDER BY specialized_industries DESC NULLS LAST, company_name DESC NULLS LAST) AS rn
    FROM customer_batches
) WHERE rn = 1
"""

INDEXED_CUSTOMERS_SQL = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS idx FROM ({CURRENT_CUSTOMERS_SQL})
"""
