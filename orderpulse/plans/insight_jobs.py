"""Exploratory jobs for the movers review, built from the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.customers import has_industries, split_industries
from orderpulse.operators import customers as C
from orderpulse.operators import insights as I
from orderpulse.operators import orders as O
from orderpulse.plans.fact_jobs import industry_daily_rollup_frame
from orderpulse.plans.facts import facts
from orderpulse.plans.order_jobs import dedup_orders
from orderpulse.session import ensure_utc, new_work_dir
from orderpulse.sources import tables


def customer_segments(spark: SparkSession, base: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Customers grouped into k segments by order frequency, size and
    product-mix breadth."""
    ensure_utc(spark)
    orders = dedup_orders(spark, base)
    features = I.customer_features(orders, O.order_lines_flat(orders))
    return I.segment_customers(features, k, seed)


def forecast_industry_daily_avg(
    spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 1, 7), history_days: int | None = None, horizon: int = 7
) -> DataFrame:
    """Each industry's daily mean amount forecast for the coming days, with
    a band for judging whether a day's move is unusual."""
    ensure_utc(spark)
    daily = industry_daily_rollup_frame(facts(spark, base)).where(F.col("date").isNotNull())
    daily = daily.withColumn(
        "amount_avg", F.when(F.col("amount_count") > 0, F.col("amount_sum") / F.col("amount_count"))
    )
    return I.forecast_daily_means(daily, as_of, history_days, horizon)


def _customer_products(spark: SparkSession, base: str) -> DataFrame:
    lines = O.order_lines_flat(dedup_orders(spark, base))
    return (
        lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum(F.coalesce("line_amount", F.lit(0.0))).alias("value"))
        .where(F.col("value") > 0)
    )


def infer_customer_industries(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Suggested industries for current customers with none listed, learned
    from the product mix of customers whose industries are known."""
    ensure_utc(spark)
    current = C.current_customers(tables.customer_batches(spark, base))
    bridge = C.normalized_industries(C.customer_bridge(current), tables.industries(spark, base))
    path = new_work_dir(spark, "customer-products")
    _customer_products(spark, base).write.parquet(path)
    products = spark.read.parquet(path)
    affinity = I.industry_affinity(products, bridge)
    targets = current.where(~has_industries()).select("customer_id")
    return I.suggest_industries(products, affinity, targets, k)


def order_amount_anomalies(spark: SparkSession, base: str, threshold: float = 3.5) -> DataFrame:
    """Fact rows whose amount is unusual for their customer and industry."""
    ensure_utc(spark)
    return I.amount_anomalies(facts(spark, base), threshold)


def industry_inference_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How often the industry learned from purchases is right for the fifth of
    the customers that is held out from learning."""
    ensure_utc(spark)
    baskets = tables.read_table(spark, base, "customer_baskets").where(has_industries()).withColumn("industries", split_industries())
    held_out = F.col("customer_no") % 5 == 0
    held = baskets.where(held_out)
    gains, model = I.industry_weights(baskets.where(~held_out))
    return held.join(I.most_likely_industry(held, gains, model), "customer_no").select(
        "customer_no", "specialized_industries", "suggested", F.array_contains("industries", F.col("suggested")).alias("correct")
    )
