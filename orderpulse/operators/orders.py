"""Order-level operators: de-duplication, line flattening and order reports.

Orders are de-duplicated by comparing 96-bit hashes of whole rows, and only
those rows whose order id occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.orders import order_amount
from orderpulse.operators.enrich import row_digest
from orderpulse.session import new_work_dir

ORDER_COLUMNS = ["order_id", "customer_id", "order_lines", "amount", "timestamp"]
# Up to so many hashes of repeated ids (8 bytes each) are sent to all tasks.
BROADCAST_IDS = 4_000_000


def dedup_orders(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into one row per consistent order and the rows of
    orders whose copies disagree.

    Rows with a NULL order_id are dropped. An order whose rows are all equal
    in every column (lines element by element) yields one row; otherwise all
    its rows go to the conflict output.

    Orders that occur once stay where they are read. Only rows whose id
    occurs again are stored, in the session's working folder, and compared.
    """
    spark = history.sparkSession
    root = new_work_dir(spark, "repeated-orders")
    rows = history.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    # Ids that share a hash by chance are only compared in vain.
    id_hash = F.xxhash64("order_id")
    rows.groupBy(id_hash.alias("id_hash")).count().where("count > 1").select("id_hash").write.parquet(f"{root}/ids")
    repeated = spark.read.parquet(f"{root}/ids")
    # Hashed rather than sorted where they are too many, so that whole rows need no sort.
    how = "broadcast" if repeated.count() <= BROADCAST_IDS else "shuffle_hash"
    repeated = repeated.hint(how)
    is_repeated = id_hash == F.col("id_hash")
    marks = (row_digest().alias("digest"), F.monotonically_increasing_id().alias("row_no"))
    rows.join(repeated, is_repeated, "left_semi").select("*", *marks).write.parquet(f"{root}/rows")
    copies = spark.read.parquet(f"{root}/rows")
    stats = copies.groupBy("order_id").agg(F.min("digest").alias("lo"), F.max("digest").alias("hi"), F.min("row_no").alias("row_no"))
    # One of the equal rows is found by its number, so that rows are not grouped with their lines.
    firsts = stats.where(F.col("lo") == F.col("hi")).select("row_no")
    conflict_ids = stats.where(F.col("lo") != F.col("hi")).select("order_id")
    one = copies.join(firsts.hint(how), "row_no", "left_semi").select(*ORDER_COLUMNS)
    clean = rows.join(repeated, is_repeated, "left_anti").unionByName(one)
    return clean, copies.join(conflict_ids.hint(how), "order_id", "left_semi").select(*ORDER_COLUMNS)


def order_lines_flat(orders: DataFrame) -> DataFrame:
    """One row per order line with its 1-based position and line value."""
    exploded = orders.select(
        "order_id", "customer_id", "timestamp", F.posexplode("order_lines").alias("pos", "line")
    )
    return exploded.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "customer_id",
        "timestamp",
        F.col("line.product_id").alias("product_id"),
        F.col("line.volume").alias("volume"),
        F.col("line.price").alias("price"),
        (F.col("line.volume") * F.col("line.price")).alias("line_amount"),
    )


def amount_check(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each order's stated amount against the total of its lines."""
    rows = history.where(F.col("order_id").isNotNull())
    computed = order_amount("order_lines")
    return rows.select(
        "order_id",
        "amount",
        computed.alias("computed_amount"),
        (F.abs(F.col("amount") - computed) > F.lit(tolerance)).alias("mismatch"),
    )


def size_distribution(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_lines").isNotNull())
        .groupBy(F.size("order_lines").cast("int").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and order amount per UTC date, each order counted once."""
    return (
        orders.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count("amount").alias("amount_count"), F.sum("amount").alias("amount_sum"))
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("amount").alias("amount_count"),
            F.sum("amount").alias("amount_sum"),
            F.avg("amount").alias("amount_avg"),
            F.min("timestamp").alias("first_order"),
            F.max("timestamp").alias("last_order"),
        )
    )


def top_customers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total amount; ties by customer id."""
    top = stats.where(F.col("amount_sum").isNotNull()).orderBy(
        F.col("amount_sum").desc(), F.col("customer_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("amount_sum").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "amount_sum", "orders"
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Per customer: the first order time, the order at that time (least id
    on a tie) and the number of distinct orders."""
    valid = orders.where(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    agg = valid.groupBy("customer_id").agg(
        F.min(F.struct("timestamp", "order_id")).alias("first"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.select(
        "customer_id",
        F.col("first.timestamp").alias("first_order"),
        F.col("first.order_id").alias("first_order_id"),
        "orders",
    )
