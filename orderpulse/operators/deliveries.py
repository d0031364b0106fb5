"""Delivered CSV files, each stored whole in one row, as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.customers import split_industries
from orderpulse.operators.products import parse_price

# Possessive throughout, so long fields need neither backtracking nor deep recursion.
QUOTED = '"(?:[^"]++|"")*+"'
FIELD = rf"(?:{QUOTED}[^,\n]*+|[^,\n]*+)"
RECORD = f"{FIELD}(?:,{FIELD})*+"
# Up to a thousand neighbouring records, and what comes before the first data row.
BLOCK = rf"(?=[^\n]){RECORD}(?:\n{RECORD}){{0,999}}+"
HEAD = rf"^(?:\r?\n)*+({RECORD})"


def _fields(record: Column) -> Column:
    """The fields of a CSV record without their quotes; empty ones are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({QUOTED}|[^,]*+)"), F.lit(1))
    bare = lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(raw, lambda f: F.nullif(bare(f), F.lit("")))


def csv_rows(files: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct data rows of each file as text, bound by header name.

    ``files`` has ``file_no``, unique, and ``content``, a UTF-8 CSV file with a
    header. Rows end in LF or CRLF, quoted fields may hold both, and a leading
    byte-order mark is skipped. Columns that a file lacks are NULL; empty
    lines are no rows.
    """
    text = F.col("content").cast("string")
    text = F.when(text.startswith("\ufeff"), text.substr(F.lit(2), F.length(text))).otherwise(text)
    bare = lambda record: F.regexp_replace(record, r"\r\z", "")
    header = _fields(bare(F.regexp_extract("text", HEAD, 1)))
    body = F.col("text").substr(F.length(F.regexp_extract("text", HEAD, 0)) + 1, F.length("text"))
    # Files are cut into blocks, which travel without the rest of their file and are parsed side by side.
    split = files.select("file_no", text.alias("text")).select("file_no", header.alias("header"), body.alias("body"))
    blocks = split.select("file_no", "header", F.posexplode_outer(F.regexp_extract_all("body", F.lit(BLOCK), F.lit(0))).alias("block_no", "block"))
    blocks = blocks.where(F.col("block").isNotNull()).repartition("file_no", "block_no")
    records = blocks.select("file_no", "header", F.explode_outer(F.regexp_extract_all("block", F.lit(f"(?=[^\\n]){RECORD}"), F.lit(0))).alias("record"))
    rows = records.select("file_no", "header", bare(F.col("record")).alias("record")).where("record != ''").select("file_no", "header", _fields(F.col("record")).alias("fields"))
    at = lambda name: F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))
    return rows.select("file_no", *[at(name).alias(name) for name in columns]).distinct()


def delivered_customers(files: DataFrame) -> DataFrame:
    """Typed customer rows of all customer files, industries as a list."""
    rows = csv_rows(files.where("dataset = 'customers'"), ["customer_id", "company_name", "specialized_industries"])
    return rows.withColumn("specialized_industries", split_industries())


def delivered_products(files: DataFrame) -> DataFrame:
    """Typed product rows of all product files, the price as a number."""
    rows = csv_rows(files.where("dataset = 'products'"), ["product_id", "product_name", "price"])
    return rows.withColumn("price", parse_price(F.col("price")))
