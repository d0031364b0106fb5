"""Jobs over the product catalog and order lines, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import customers as C
from orderpulse.operators import orders as O
from orderpulse.operators import products as P
from orderpulse.plans.order_jobs import _DEDUP_CTE, _LINES_CTE, dedup_orders
from orderpulse.session import ensure_utc, input_state, new_work_dir, path_exists
from orderpulse.sources import tables


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return O.order_lines_flat(dedup_orders(spark, base))


def load_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalog as typed rows, repeated rows removed."""
    ensure_utc(spark)
    return P.typed_catalog(tables.products(spark, base))


def unusable_product_prices(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows whose price is missing or unparseable, with the raw text."""
    ensure_utc(spark)
    return P.unusable_prices(tables.products(spark, base))


_CATALOG_CTE = r"""
catalog AS (
    SELECT product_id, product_name,
        CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM (SELECT DISTINCT product_id, product_name, price FROM products)
)
"""

LOAD_PRODUCTS_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"


def line_price_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Order lines priced at none of their product's catalog prices."""
    ensure_utc(spark)
    return P.price_deviations(_lines(spark, base), P.typed_catalog(tables.products(spark, base)))


LINE_PRICE_DEVIATION_SQL = f"""
WITH {_LINES_CTE}, {_CATALOG_CTE},
ranges AS (SELECT product_id, min(price) AS catalog_min, max(price) AS catalog_max
           FROM catalog WHERE price IS NOT NULL GROUP BY product_id)
SELECT f.order_id, f.line_no, f.product_id, f.price, r.catalog_min, r.catalog_max,
    CASE WHEN r.catalog_min <> 0 THEN f.price / r.catalog_min END AS ratio
FROM flat f JOIN ranges r USING (product_id)
WHERE f.price IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = f.product_id AND c.price = f.price)
"""


def unknown_product_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines naming a product missing from the catalog."""
    ensure_utc(spark)
    return P.unknown_product_lines(_lines(spark, base), tables.products(spark, base))


UNKNOWN_PRODUCT_LINES_SQL = f"""
WITH {_LINES_CTE}
SELECT order_id, line_no, product_id, volume, price FROM flat f
WHERE f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""


def product_daily_demand(spark: SparkSession, base: str) -> DataFrame:
    """Lines, volume and line value per product and day."""
    ensure_utc(spark)
    return P.daily_demand(_lines(spark, base))


PRODUCT_DAILY_DEMAND_SQL = f"""
WITH {_LINES_CTE}
SELECT product_id, CAST("timestamp" AS DATE) AS date, count(*) AS lines,
    CAST(sum(volume) AS BIGINT) AS volume_sum, sum(line_amount) AS value_sum
FROM flat WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def _bridge(spark: SparkSession, base: str) -> DataFrame:
    return C.customer_bridge(C.current_customers(tables.customer_batches(spark, base)))


def product_sales_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Volume and line value per industry and product."""
    ensure_utc(spark)
    return P.sales_by_industry(_lines(spark, base), _bridge(spark, base))


_SALES_CTE = (
    _LINES_CTE
    + """,
cur AS (
    SELECT customer_id, specialized_industries FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY delivered_at DESC, specialized_industries DESC NULLS LAST, company_name DESC NULLS LAST) AS rn
        FROM customer_batches) WHERE rn = 1
),
bridge AS (
    SELECT customer_id, unnest(string_split(specialized_industries, ';')) AS industry
    FROM cur WHERE specialized_industries IS NOT NULL AND specialized_industries <> ''
),
sales AS (
    SELECT b.industry, f.product_id, count(*) AS lines, CAST(sum(f.volume) AS BIGINT) AS volume_sum,
        sum(f.line_amount) AS value_sum
    FROM flat f JOIN bridge b ON f.customer_id = b.customer_id
    GROUP BY b.industry, f.product_id
)
"""
)

PRODUCT_SALES_BY_INDUSTRY_SQL = f"WITH {_SALES_CTE} SELECT * FROM sales"


def top_products_per_industry(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The products with the highest line value in each industry."""
    ensure_utc(spark)
    sales = P.sales_by_industry(_lines(spark, base), _bridge(spark, base)).where(F.col("value_sum").isNotNull())
    ranked = P.top_per_group(sales, "industry", [F.col("value_sum").desc(), F.col("product_id").asc()], k)
    return ranked.select("industry", "rank", "product_id", "value_sum", "volume_sum")


TOP_PRODUCTS_PER_INDUSTRY_SQL = f"""
WITH {_SALES_CTE},
ranked AS (
    SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY value_sum DESC, product_id) AS INTEGER) AS rank,
        product_id, value_sum, volume_sum
    FROM sales WHERE value_sum IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
"""


def approx_top_products(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The products on most order lines (exact counts, so within any error bound)."""
    ensure_utc(spark)
    return P.product_line_counts(_lines(spark, base), k)


APPROX_TOP_PRODUCTS_SQL = f"""
WITH {_LINES_CTE},
counts AS (SELECT product_id, count(*) AS lines_approx FROM flat WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY lines_approx DESC, product_id) AS INTEGER) AS rank, product_id, lines_approx
FROM counts ORDER BY rank LIMIT 20
"""


_ORDER_SETS: dict[tuple[str, ...], str] = {}


def order_sets_table(spark: SparkSession, base: str) -> DataFrame:
    """Each de-duplicated order's product set, written once per application
    to a work table because the basket jobs read it several times."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), input_state(spark, base))
    path = _ORDER_SETS.get(key)
    if path is None or not path_exists(spark, path):
        path = new_work_dir(spark, "order-sets")
        P.order_product_sets(dedup_orders(spark, base)).write.parquet(path)
        _ORDER_SETS[key] = path
    return spark.read.parquet(path)


def product_pair_cooccurrence(spark: SparkSession, base: str, min_support: float = 0.001) -> DataFrame:
    """Pairs of products bought together in at least min_support of orders."""
    ensure_utc(spark)
    return P.pair_cooccurrence(order_sets_table(spark, base), min_support)


_ITEMS_CTE = (
    _DEDUP_CTE
    + """,
items AS (
    SELECT DISTINCT order_id, product_id FROM (
        SELECT order_id, unnest(order_lines).product_id AS product_id FROM dedup WHERE order_lines IS NOT NULL)
    WHERE product_id IS NOT NULL
),
m AS (SELECT count(DISTINCT order_id) AS m FROM items)
"""
)

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH {_ITEMS_CTE}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 0.001 * (SELECT m FROM m)
"""


def frequent_product_sets(spark: SparkSession, base: str, min_support: float = 0.05) -> DataFrame:
    """Every product set bought together in at least min_support of orders."""
    ensure_utc(spark)
    return P.frequent_itemsets(order_sets_table(spark, base), min_support)

UNUSABLE_PRODUCT_PRICES_SQL = r"""
SELECT product_id, product_name, price AS raw_price
FROM (SELECT DISTINCT product_id, product_name, price FROM products)
WHERE price IS NULL
   OR NOT regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""
