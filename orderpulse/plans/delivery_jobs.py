"""Jobs over the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.deliveries import delivered_customers, delivered_products
from orderpulse.session import ensure_utc, new_work_dir
from orderpulse.sources.tables import read_table


def load_csv_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Load delivered CSV files into a typed customer and a typed product table.

    Returns the rows of both tables under common column names.
    """
    ensure_utc(spark)
    files = read_table(spark, base, "delivery_files")
    root = new_work_dir(spark, "deliveries")
    delivered_customers(files).write.parquet(f"{root}/customers")
    delivered_products(files).write.parquet(f"{root}/products")
    customers = spark.read.parquet(f"{root}/customers").select(
        "file_no", F.lit("customers").alias("dataset"), F.col("customer_id").alias("id"), F.col("company_name").alias("name"),
        "specialized_industries", F.lit(None).cast("double").alias("price"),
    )
    products = spark.read.parquet(f"{root}/products").select(
        "file_no", F.lit("products").alias("dataset"), F.col("product_id").alias("id"), F.col("product_name").alias("name"),
        F.lit(None).cast("array<string>").alias("specialized_industries"), "price",
    )
    return customers.unionByName(products)
