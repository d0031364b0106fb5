"""Products: the typed catalog, line audits, demand and basket analysis."""

from __future__ import annotations

from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.customers import strip_space
from orderpulse.session import new_work_dir

# A decimal number: optional sign, digits, at most one '.'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_price(text) -> F.Column:
    """Price text to a double: surrounding white space removed, then a plain
    decimal number; anything else (empty, 'N/A', a decimal comma) is NULL."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def typed_catalog(products: DataFrame) -> DataFrame:
    """One row per distinct catalog row with the price as a number."""
    return products.select("product_id", "product_name", "price").distinct().select(
        "product_id", "product_name", parse_price(F.col("price")).alias("price")
    )


def unusable_prices(products: DataFrame) -> DataFrame:
    """Distinct catalog rows whose price is missing or unparseable, raw text kept."""
    distinct = products.select("product_id", "product_name", "price").distinct()
    return distinct.where(parse_price(F.col("price")).isNull()).select(
        "product_id", "product_name", F.col("price").alias("raw_price")
    )


def price_deviations(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose price equals none of their product's catalog prices.

    An anti-join on (product, price) finds them without gathering any
    product's price list; products absent from the catalog drop out in the
    join to the per-product price range.
    """
    prices = catalog.where(F.col("price").isNotNull()).select("product_id", "price").distinct()
    ranges = prices.groupBy("product_id").agg(F.min("price").alias("catalog_min"), F.max("price").alias("catalog_max"))
    priced = lines.where(F.col("price").isNotNull())
    off = priced.join(prices, ["product_id", "price"], "left_anti")
    return off.join(ranges, "product_id").select(
        "order_id",
        "line_no",
        "product_id",
        "price",
        "catalog_min",
        "catalog_max",
        F.try_divide(F.col("price"), F.col("catalog_min")).alias("ratio"),
    )


def unknown_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id is NULL or not in the catalog (exact text)."""
    ids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return lines.join(ids, "product_id", "left_anti").select("order_id", "line_no", "product_id", "volume", "price")


def daily_demand(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy("product_id", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("volume").cast("bigint").alias("volume_sum"),
            F.sum("line_amount").alias("value_sum"),
        )
    )


# Up to so many rows of one side of a join are sent to all tasks.
BROADCAST_ROWS = 1_000_000


def looked_up(side: DataFrame) -> DataFrame:
    """The smaller side of a join, marked so that the larger one is never sorted,
    and not even shuffled if the smaller one has few rows."""
    return side.hint("broadcast" if side.count() <= BROADCAST_ROWS else "shuffle_hash")


def sales_by_industry(lines: DataFrame, bridge: DataFrame) -> DataFrame:
    """Volume and line value per industry and product.

    Lines meet the industries of their customer first and are then added up
    task by task, so a task holds one row per industry and product.
    """
    return lines.join(looked_up(bridge), "customer_id").groupBy("industry", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("volume").cast("bigint").alias("volume_sum"),
        F.sum("line_amount").alias("value_sum"),
    )


def top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first k rows of each group, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def product_line_counts(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products on most lines, counted exactly with map-side combining
    (a per-task hash map of products), ranked by count then id."""
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines_approx")
    )
    top = counts.orderBy(F.col("lines_approx").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("lines_approx").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "lines_approx")


def order_product_sets(orders: DataFrame) -> DataFrame:
    """Each order's set of distinct non-NULL product ids, non-empty sets only."""
    items = F.array_distinct(F.filter(F.transform("order_lines", lambda l: l.getField("product_id")), lambda p: p.isNotNull()))
    sets = orders.select("order_id", items.alias("items"))
    return sets.where(F.size("items") > 0)


def _frequent_products(sets: DataFrame, threshold: float) -> list[str]:
    """The products in at least ``threshold`` sets, in code point order.

    There are at most as many as a mean set has products, divided by the share
    of sets that the threshold stands for, however many orders there are.
    """
    counts = sets.select(F.explode("items").alias("product_id")).groupBy("product_id").count()
    return sorted(r[0] for r in counts.where(F.col("count") >= F.lit(threshold)).select("product_id").collect())


def _members(batch: pa.RecordBatch, products: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Of each frequent product in a batch of sets: the set's row and the product's number."""
    items = batch.column(0)
    values = pc.list_flatten(items)
    codes = pc.index_in(values, value_set=pa.array(products, values.type))
    found = codes.is_valid().to_numpy(zero_copy_only=False)
    return pc.list_parent_indices(items).to_numpy()[found].astype(np.int64), codes.drop_null().to_numpy().astype(np.int64)


def frequent_itemsets(sets: DataFrame, min_support: float) -> DataFrame:
    """Every product set contained in at least min_support of the order sets.

    Orders are stored as one bit for each frequent product. Sets grow by one
    product at a time from those found frequent, and every task counts all
    candidates over its orders. Candidates and results are as many as the
    support allows, whatever the number of orders.
    """
    spark = sets.sparkSession
    threshold = max(sets.count() * min_support, 1)
    products = _frequent_products(sets, threshold)

    def to_bits(batches):
        for batch in batches:
            rows, codes = _members(batch, products)
            bits = np.zeros((len(products), -(-batch.num_rows // 64) * 64), bool)
            bits[codes, rows] = True
            yield pa.record_batch([pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["bits"])

    path = new_work_dir(spark, "order-bits")
    sets.select("items").mapInArrow(to_bits, "bits binary").write.parquet(path)

    def supports(candidates: np.ndarray) -> dict[int, int]:
        def count(batches):
            totals = np.zeros(len(candidates), np.int64)
            for batch in batches:
                for bits in batch.column(0):
                    orders = np.frombuffer(bits.as_buffer(), np.uint64).reshape(len(products), -1)
                    step = max(1, 2_000_000 // orders.shape[1])
                    for i in range(0, len(candidates), step):
                        shared = np.bitwise_and.reduce([orders[column] for column in candidates[i : i + step].T])
                        totals[i : i + step] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
            yield pa.record_batch([pa.array(np.arange(len(totals))), pa.array(totals)], ["candidate", "orders"])

        counted = spark.read.parquet(path).mapInArrow(count, "candidate bigint, orders bigint")
        total = counted.groupBy("candidate").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= F.lit(threshold))
        return {r[0]: r[1] for r in total.collect()}

    found, candidates = [], [(i,) for i in range(len(products))]
    while candidates:
        kept = sorted((candidates[i], n) for i, n in supports(np.array(candidates)).items())
        found += [([products[i] for i in items], len(items), n) for items, n in kept]
        same_start = groupby((items for items, _ in kept), lambda items: items[:-1])
        candidates = [(*a, b[-1]) for _, group in same_start for a, b in combinations(group, 2)]
    return spark.createDataFrame(found, "items array<string>, size int, orders bigint")


# Up to so many pair numbers are counted in an array (4 bytes each) per task.
COUNTED_PAIRS = 2**26


def pair_cooccurrence(sets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """Pairs of distinct products contained together in at least
    ``min_support`` of the non-empty order sets, with exact order counts.

    A pair can only reach the threshold if both of its products do, so only
    frequent products are paired. Each task forms the pairs of its orders and
    adds them up before anything is shuffled: what is shuffled depends on the
    number of tasks (``num_partitions``, by default two for each core) and of pairs,
    not on that of orders.
    """
    spark = sets.sparkSession
    threshold = sets.count() * min_support
    products = _frequent_products(sets, threshold)
    n = len(products)

    def rows(pairs, orders):
        for i in range(0, len(pairs), 100_000):
            yield pa.record_batch([pa.array(pairs[i : i + 100_000], pa.int64()), pa.array(orders[i : i + 100_000], pa.int64())], ["pair", "orders"])

    def count(batches):
        totals = np.zeros(n * n, np.int32) if n * n <= COUNTED_PAIRS else None
        waiting: list[np.ndarray] = []

        def add_up():
            pairs = np.concatenate(waiting) if waiting else np.zeros(0, np.int64)
            waiting.clear()
            if totals is None:
                yield from rows(*np.unique(pairs, return_counts=True))
            else:
                np.add(totals, np.bincount(pairs, minlength=n * n), out=totals, casting="unsafe")

        for batch in batches:
            order, code = _members(batch, products)
            order, code = np.divmod(np.sort(order * n + code), max(n, 1))
            # Products of one order are neighbours: pair each with the one ``apart`` places on.
            for apart in range(1, len(order)):
                together = order[apart:] == order[:-apart]
                if not together.any():
                    break
                waiting.append(code[:-apart][together] * n + code[apart:][together])
                if sum(map(len, waiting)) > 10_000_000:
                    yield from add_up()
        yield from add_up()
        if totals is not None:
            pairs = np.flatnonzero(totals)
            yield from rows(pairs, totals[pairs])

    tasks = num_partitions or 2 * spark.sparkContext.defaultParallelism
    counted = sets.select("items").coalesce(tasks).mapInArrow(count, "pair bigint, orders bigint").repartition("pair")
    kept = counted.groupBy("pair").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= F.lit(threshold))
    names = spark.createDataFrame(list(enumerate(products)), "code bigint, product string")
    a = names.select(F.col("code").alias("code_a"), F.col("product").alias("product_a"))
    b = names.select(F.col("code").alias("code_b"), F.col("product").alias("product_b"))
    coded = kept.select(F.expr(f"pair div {max(n, 1)}").alias("code_a"), F.expr(f"pair % {max(n, 1)}").alias("code_b"), "orders")
    return coded.join(F.broadcast(a), "code_a").join(F.broadcast(b), "code_b").select("product_a", "product_b", "orders")
