"""Readers for the stored input tables.

A data set is stored as Parquet under ``<base>/<name>.parquet``, either as a
single file or as a folder of part files. Readers always give the columns of
the documented schema in their documented order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse import schemas
from orderpulse.session import is_directory

TABLE_COLUMNS = {
    "order_history": [f.name for f in schemas.ORDER.fields],
    "order_messages": [f.name for f in schemas.TOPIC_RECORD.fields],
    "customer_batches": [f.name for f in schemas.CUSTOMER_DELIVERY.fields],
    "products": [f.name for f in schemas.PRODUCT_TEXT.fields],
    "industries": ["industry_no", "industry"],
}

TABLE_SCHEMAS = {
    "order_history": schemas.ORDER,
    "order_messages": schemas.TOPIC_RECORD,
    "customer_batches": schemas.CUSTOMER_DELIVERY,
    "products": schemas.PRODUCT_TEXT,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with an explicit schema where one is known."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def order_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_history")


def order_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_messages")


def customer_batches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_batches")


def products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def industries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "industries")


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream.

    A file stream watches a folder; a table kept as one file is watched
    through its parent folder with a file-name filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        df = reader.load(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").load(base)
    return df.select(*TABLE_COLUMNS[name])
