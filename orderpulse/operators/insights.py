"""Exploratory models around the movers review: segments, forecasts,
suggested industries and amount anomalies.

All of them aggregate first (per customer, per industry and day, per
customer and product) and fit on the aggregates, so their cost grows with
the number of groups, not with a single group's size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.products import looked_up
from orderpulse.session import new_work_dir


def customer_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: order count, mean amount, mean lines per order and the
    share of distinct products among its lines (product mix breadth)."""
    per_order = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("amount").alias("amount_avg"),
        F.avg(F.size("order_lines")).alias("lines_avg"),
    )
    mix = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        (F.approx_count_distinct("product_id") / F.count(F.lit(1))).alias("product_breadth")
    )
    return per_order.join(mix, "customer_id", "left").fillna(0.0, ["amount_avg", "lines_avg", "product_breadth"])


def segment_customers(features: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """k-means segments on standardised log-scaled features."""
    prepared = features.select(
        "*",
        F.log1p("orders").alias("f_orders"),
        (F.signum("amount_avg") * F.log1p(F.abs("amount_avg"))).alias("f_amount"),
        F.col("lines_avg").alias("f_lines"),
        F.col("product_breadth").alias("f_breadth"),
    )
    assembled = VectorAssembler(inputCols=["f_orders", "f_amount", "f_lines", "f_breadth"], outputCol="raw").transform(prepared)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer_id", "orders", "amount_avg", "lines_avg", "product_breadth", F.col("segment").cast("int").alias("segment")
    )


def forecast_daily_means(daily: DataFrame, as_of: dt.date, history_days: int | None = None, horizon: int = 7) -> DataFrame:
    """Forecast each industry's daily mean amount for the next days.

    A least-squares line through all daily means before as_of, or those of
    the last ``history_days`` days, with a band of two residual standard
    deviations: a day outside the band is an unusual move.
    """
    recent = daily.where((F.col("date") < F.lit(as_of)) & F.col("amount_avg").isNotNull())
    if history_days is not None:
        recent = recent.where(F.col("date") >= F.lit(as_of - dt.timedelta(days=history_days)))
    recent = recent.withColumn("t", F.datediff("date", F.lit(as_of)).cast("double"))
    fit = recent.groupBy("industry").agg(
        F.regr_slope("amount_avg", "t").alias("slope"),
        F.regr_intercept("amount_avg", "t").alias("intercept"),
        F.avg("amount_avg").alias("mean"),
        F.count(F.lit(1)).alias("days_used"),
    )
    fit = fit.withColumn("slope", F.coalesce("slope", F.lit(0.0))).withColumn(
        "intercept", F.coalesce("intercept", F.col("mean"))
    )
    resid = recent.join(fit, "industry").groupBy("industry").agg(
        F.stddev_samp(F.col("amount_avg") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("resid_sd")
    )
    steps = fit.join(resid, "industry").select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    t = F.col("h").cast("double")
    point = F.col("intercept") + F.col("slope") * t
    band = F.lit(2.0) * F.coalesce(F.col("resid_sd"), F.lit(0.0))
    return steps.select(
        "industry",
        F.date_add(F.lit(as_of), F.col("h")).alias("forecast_date"),
        point.alias("forecast_avg"),
        (point - band).alias("lower"),
        (point + band).alias("upper"),
        "days_used",
    )


def industry_affinity(customer_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Lift of each industry for each product: P(industry | product) over
    P(industry), from labelled customers' line value spread over their
    listed industries. Lift removes the pull of large industries. The values by
    product and industry are stored, because every part of the lift needs them."""
    labelled = customer_products.join(looked_up(bridge), "customer_id")
    path = new_work_dir(bridge.sparkSession, "industry-values")
    labelled.groupBy("product_id", "industry").agg(F.sum("value").alias("v")).write.parquet(path)
    per_pair = bridge.sparkSession.read.parquet(path)
    per_product = per_pair.groupBy("product_id").agg(F.sum("v").alias("product_total"))
    per_industry = per_pair.groupBy("industry").agg(F.sum("v").alias("industry_total"))
    grand = per_pair.agg(F.sum("v").alias("grand")).first()[0] or 0.0
    return (
        per_pair.join(per_product, "product_id")
        .join(per_industry, "industry")
        .select(
            "product_id",
            "industry",
            ((F.col("v") / F.col("product_total")) / (F.col("industry_total") / F.lit(grand))).alias("p"),
        )
        .where(F.col("p") > 0)
    )


def suggest_industries(customer_products: DataFrame, affinity: DataFrame, targets: DataFrame, k: int = 3) -> DataFrame:
    """Score industries for target customers by their product mix: the sum
    over products of the customer's value share times the product's lift
    for the industry; the k best per customer."""
    shares = customer_products.join(looked_up(targets), "customer_id", "left_semi")
    total = shares.groupBy("customer_id").agg(F.sum("value").alias("total"))
    weighted = shares.join(total, "customer_id").select(
        "customer_id", "product_id", (F.col("value") / F.col("total")).alias("share")
    )
    scores = weighted.join(affinity, "product_id").groupBy("customer_id", "industry").agg(
        F.sum(F.col("share") * F.col("p")).alias("score")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("industry").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def amount_anomalies(facts: DataFrame, threshold: float = 3.5, min_orders: int = 5) -> DataFrame:
    """Orders whose amount is far from their customer-and-industry median,
    measured in robust standard deviations (1.4826 x median absolute
    deviation). Where most amounts are equal that deviation is 0, and the
    mean absolute deviation takes its place. Orders of groups with fewer than
    ``min_orders`` rows are not judged: their ``is_anomaly`` is NULL."""
    rows = facts.where(F.col("amount").isNotNull() & F.col("customer_id").isNotNull())
    med = rows.groupBy("customer_id", "industry").agg(
        F.percentile_approx("amount", 0.5, 10000).alias("median"), F.count(F.lit(1)).alias("n")
    )
    dev = rows.join(med, ["customer_id", "industry"]).withColumn("dev", F.abs(F.col("amount") - F.col("median")))
    mad = dev.groupBy("customer_id", "industry").agg(
        F.percentile_approx("dev", 0.5, 10000).alias("mad"), F.avg("dev").alias("mean_dev")
    )
    scored = dev.join(mad, ["customer_id", "industry"])
    score = F.when(F.col("mad") > 0, F.col("dev") / (F.lit(1.4826) * F.col("mad"))).when(
        F.col("mean_dev") > 0, F.col("dev") / (F.lit(1.2533) * F.col("mean_dev"))
    )
    score = F.when(F.col("n") >= min_orders, score)
    return scored.select(
        "order_id",
        "customer_id",
        "industry",
        "timestamp",
        "amount",
        "median",
        "mad",
        score.alias("score"),
        F.when(F.col("n") >= min_orders, F.coalesce(score, F.lit(0.0)) > F.lit(threshold)).alias("is_anomaly"),
    )


def industry_weights(learned: DataFrame, smoothing: float = 0.5) -> tuple[DataFrame, list[tuple[str, float, float]]]:
    """A naive Bayes model of which industries buy which products.

    ``learned`` has ``industries`` and ``product_ids`` per customer. Returns how
    much one purchase of a product speaks for an industry that is known to buy
    it, and per industry its prior and the weight of any other purchase.
    """
    listed = learned.select(F.explode(F.array_distinct("industries")).alias("industry"), "product_ids")
    bought = listed.select("industry", F.explode("product_ids").alias("product_id")).groupBy("industry", "product_id").agg(F.count(F.lit(1)).alias("n"))
    priors = listed.groupBy("industry").agg(F.count(F.lit(1)).alias("customers"))
    totals = bought.groupBy("industry").agg(F.sum("n").alias("purchases"))
    products = bought.select("product_id").distinct().count()
    # One row per industry: as many as the industry list has names.
    rows = priors.join(totals, "industry", "left").orderBy("industry").collect()
    everyone = sum(r.customers for r in rows)
    model = [(r.industry, math.log(r.customers / everyone), math.log(smoothing / ((r.purchases or 0) + smoothing * max(products, 1)))) for r in rows]
    return bought.select("product_id", "industry", F.log1p(F.col("n") / smoothing).alias("gain")), model


def most_likely_industry(customers: DataFrame, gains: DataFrame, model: list[tuple[str, float, float]]) -> DataFrame:
    """The industry that each customer's purchases point to most; ties by name.

    ``customers`` has ``customer_no`` and ``product_ids``. Without purchases
    the most common industry is suggested.
    """
    industries = F.array(*[F.struct(F.lit(name).alias("industry"), F.lit(prior).alias("prior"), F.lit(other).alias("other")) for name, prior, other in model])
    purchases = F.coalesce(F.size(F.filter("product_ids", lambda p: p.isNotNull())), F.lit(0))
    base = customers.select("customer_no", purchases.alias("purchases"), F.inline(industries)).select(
        "customer_no", "industry", (F.col("prior") + F.col("purchases") * F.col("other")).alias("score")
    )
    found = customers.select("customer_no", F.explode("product_ids").alias("product_id")).join(gains, "product_id")
    scores = base.unionByName(found.select("customer_no", "industry", F.col("gain").alias("score"))).groupBy("customer_no", "industry").agg(F.sum("score").alias("score"))
    # Rounded, so that the order of addition decides no tie.
    best = F.min_by("industry", F.struct(-F.round("score", 6), "industry"))
    return scores.groupBy("customer_no").agg(best.alias("suggested"))
