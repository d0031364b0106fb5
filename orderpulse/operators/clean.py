"""Orders repaired for analysis: each once, with sound customer ids.

Order headers from history and live feed repeat and differ in how they write
customer ids. Here ids are repaired first; an order whose rows then still
disagree is set aside, not guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.customers import canonical_customer_id
from orderpulse.functions.orders import order_date

ORDER_FIELDS = ["customer_id", "amount", "timestamp"]


def repaired_orders(headers: DataFrame) -> DataFrame:
    """Order headers with ten-digit customer ids; rows without an order id go."""
    return headers.where(F.col("order_id").isNotNull()).select("order_id", canonical_customer_id().alias("customer_id"), "amount", "timestamp")


def orders_once(repaired: DataFrame) -> DataFrame:
    """One row per order id, and whether its rows disagree (``conflict``).

    NULL equals NULL. The ids are aggregated as numbers, so that repeated rows
    combine by hash before the shuffle.
    """
    rows = repaired.withColumn("customer_id", F.col("customer_id").cast("bigint"))
    seen = [f(c).alias(f"{name}_{c}") for c in ORDER_FIELDS for name, f in (("least", F.min), ("most", F.max), ("filled", F.count))]
    orders = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"), *seen)
    conflict = F.lit(False)
    for c in ORDER_FIELDS:
        filled = F.col(f"filled_{c}")
        conflict |= ((filled > 0) & (filled < F.col("rows"))) | ~F.col(f"least_{c}").eqNullSafe(F.col(f"most_{c}"))
    return orders.select(
        "order_id",
        F.lpad(F.col("least_customer_id").cast("string"), 10, "0").alias("customer_id"),
        F.col("least_amount").alias("amount"),
        F.col("least_timestamp").alias("timestamp"),
        conflict.alias("conflict"),
    )


def order_industries(orders: DataFrame, customer_industries: DataFrame) -> DataFrame:
    """One row per order and industry of its customer."""
    return orders.join(customer_industries, "customer_id").select(
        "order_id", "industry", "customer_id", "timestamp", order_date("timestamp").alias("date"), "amount"
    )


def differing_rows(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per date and industry, how two tables of order-industry rows differ.

    Both are compared as multisets of whole rows, NULL equal to NULL; dates and
    industries without a difference are left out.
    """
    sides = stored.withColumn("old", F.lit(1)).withColumn("new", F.lit(0)).unionByName(
        current.withColumn("old", F.lit(0)).withColumn("new", F.lit(1))
    )
    rows = sides.groupBy(*stored.columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return (
        rows.groupBy("date", "industry")
        .agg(
            F.sum("old").alias("stored_rows"),
            F.sum("new").alias("current_rows"),
            F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("outdated_rows"),
            F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("missing_rows"),
        )
        .where("outdated_rows > 0 OR missing_rows > 0")
    )
