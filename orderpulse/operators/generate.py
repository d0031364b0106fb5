"""Seeded generation of order histories of any size.

For every date of a range, n orders with n drawn from max/2 .. max are
spread evenly from midnight UTC. Each order gets a customer drawn uniformly,
1 to 100 lines, each a product drawn uniformly with replacement at its
catalog price with a volume of 0 to 100, and its amount is the sum of
volume * price over the lines. Every draw is a hash of the seed and the
row's position (date, order number, line number), so the same arguments
give the same rows at any parallelism.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.orders import order_amount

MAX_LINES = 100
MAX_VOLUME = 100
SLOTS_PER_TASK = 200_000


def contiguous_index(df: DataFrame, order_cols: list[str], name: str = "idx") -> DataFrame:
    """Number rows 0 .. n-1 in the order of ``order_cols`` (which must make
    rows unique) without funnelling the table through one task.

    Rows are range-sorted; each sorted partition numbers its rows locally,
    and a table of per-partition counts (one row per partition) gives each
    partition its starting offset.
    """
    sorted_df = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id())
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)) - 1
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def _draw(seed: int, tag: str, *cols) -> F.Column:
    """A 64-bit hash of the seed, a tag naming the draw and the row position."""
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols)


def _uniform_int(seed: int, tag: str, n, *cols) -> F.Column:
    """An integer drawn from 0 .. n-1."""
    return F.pmod(_draw(seed, tag, *cols), n if isinstance(n, F.Column) else F.lit(n))


def _uuid_text(seed: int, *cols) -> F.Column:
    """A version-4-shaped UUID text derived from the seed and position."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    first: dt.date,
    last: dt.date,
    max_per_day: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Orders in the order schema for every date from first to last inclusive.

    ``customers`` needs ``customer_id`` (unique); ``products`` needs
    ``product_id`` and a non-NULL ``price``.
    """
    spark = customers.sparkSession
    cust = contiguous_index(customers.select("customer_id").distinct(), ["customer_id"], "c_idx")
    prod = contiguous_index(
        products.where(F.col("price").isNotNull()).select("product_id", "price").distinct(), ["product_id", "price"], "p_idx"
    )
    n_cust = cust.count()
    n_prod = prod.count()
    n_days = (last - first).days + 1
    low = max_per_day // 2
    # Every date has max_per_day slots, of which its first n hold orders: one range
    # covers them all, so the orders of a date are made by as many tasks as they need.
    slots = n_days * max_per_day
    slot = spark.range(0, slots, 1, max(spark.sparkContext.defaultParallelism, -(-slots // SLOTS_PER_TASK)))
    slot = slot.select(F.date_add(F.lit(first), F.expr(f"cast(id div {max(max_per_day, 1)} AS INT)")).alias("day"), (F.col("id") % max(max_per_day, 1)).alias("i"))
    orders = slot.withColumn("n", F.lit(low) + _uniform_int(seed, "n", max_per_day - low + 1, F.col("day"))).where("i < n")
    midnight_us = F.unix_micros(F.to_timestamp(F.col("day")))
    # i * 86400 / n seconds, rounded to the microsecond in exact integer arithmetic.
    offset_us = F.expr("(cast(i AS BIGINT) * 172800000000 + n) div (cast(n AS BIGINT) * 2)")
    orders = orders.select(
        "day",
        "i",
        _uuid_text(seed, F.col("day"), F.col("i")).alias("order_id"),
        F.timestamp_micros(midnight_us + offset_us).alias("timestamp"),
        _uniform_int(seed, "c", n_cust, F.col("day"), F.col("i")).alias("c_idx"),
        (F.lit(1) + _uniform_int(seed, "l", MAX_LINES, F.col("day"), F.col("i"))).alias("n_lines"),
    )
    lines = orders.select("order_id", F.explode(F.sequence(F.lit(1), F.col("n_lines").cast("int"))).alias("line_no"), "day", "i")
    lines = lines.select(
        "order_id",
        "line_no",
        _uniform_int(seed, "p", n_prod, F.col("day"), F.col("i"), F.col("line_no")).alias("p_idx"),
        _uniform_int(seed, "v", MAX_VOLUME + 1, F.col("day"), F.col("i"), F.col("line_no")).cast("int").alias("volume"),
    )
    priced = lines.join(prod, "p_idx")
    grouped = priced.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "product_id", "volume", "price"))).alias("l")
    )
    order_lines = F.transform(
        "l",
        lambda x: F.struct(
            x.getField("product_id").alias("product_id"),
            x.getField("volume").alias("volume"),
            x.getField("price").alias("price"),
        ),
    )
    with_lines = grouped.select("order_id", order_lines.alias("order_lines"))
    headers = orders.join(cust, "c_idx").select("order_id", "customer_id", "timestamp")
    return headers.join(with_lines, "order_id").select(
        "order_id", "customer_id", "order_lines", order_amount("order_lines").alias("amount"), "timestamp"
    )
