"""File sources and sinks: CSV deliveries, JSON-lines orders, Parquet tables."""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse import schemas
from orderpulse.functions.orders import ORDER_JSON_OPTIONS


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV letting Spark infer column types.

    Inference turns an id such as '0000001234' into the number 1234, which
    no longer matches the order's text id; this reader exists to expose that
    loss in deliveries, while the jobs read every field as text.
    """
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str], line_breaks: bool = False, keep_file: bool = False) -> DataFrame:
    """Read headed CSV files with every field as text, each file's columns
    bound by its own header.

    Files may order their columns differently, lack some (NULL) or have more
    (ignored); folders are read with all folders in them. ``line_breaks`` allows
    them in quoted fields (as LF, whatever ends the file's lines); each file is then
    read by one task, because it cannot be split. ``keep_file`` adds ``file_path`` and ``file_time``, when the row's
    file was written. No files give no rows.
    """
    options = {"header": "true", "multiLine": line_breaks, "escape": '"'}
    of_file = [F.col("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("file_time")] if keep_file else []
    found = []
    for header, files in csv_headers(spark, path):
        # A schema binds by position, so repeated and unwanted columns need names of their own.
        names = [name if name in columns and name not in header[:i] else f"_{i}" for i, name in enumerate(header)]
        rows = spark.read.schema(", ".join(f"`{name}` string" for name in names)).options(**options).csv(files)
        found.append(rows.select(*[(F.col(c) if c in names else F.lit(None).cast("string")).alias(c) for c in columns], *of_file))
    if not found:
        return spark.createDataFrame([], ", ".join([*(f"`{c}` string" for c in columns), *(["file_path string", "file_time timestamp"] if keep_file else [])]))
    return reduce(DataFrame.union, found)


def csv_headers(spark: SparkSession, path: str | list[str]) -> list[tuple[list[str], list[str]]]:
    """The different headers of CSV files, each with the paths of its files.

    Only the first line of a file is kept; the paths are those that the
    session lists to read the folder anyway.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select("value", "_metadata.file_path", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    first = lines.where(F.trim("value") != "").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    found = []
    for line, files in first.groupBy("header").agg(F.sort_array(F.collect_list("file_path"))).orderBy("header").collect():
        header = next(csv.reader([line.removeprefix("\ufeff").rstrip("\r")]))
        found.append((header, [literal_path(f) for f in files]))
    return found


def literal_path(uri: str) -> str:
    """A path that readers take as it is, from the encoded form in which Spark names files."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def read_customer_deliveries(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Customer deliveries from headed CSV files; empty fields are NULL.

    ``delivered_at`` is the column of that name, in the file or in the name of
    its folder (``delivered_at=2025-10-01 06:00:00/``), or else the time at
    which the file was written.
    """
    names = ["customer_id", "company_name", "specialized_industries"]
    rows = read_csv_text(spark, path, [*names, "delivered_at"], line_breaks, keep_file=True)
    # Paths are encoded, and so are the values in the names of folders.
    folder = F.try_url_decode(F.try_url_decode(F.regexp_extract("file_path", "/delivered_at=([^/]+)/", 1)))
    at = F.coalesce(F.try_to_timestamp("delivered_at"), F.try_to_timestamp(folder), "file_time")
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in names], at.alias("delivered_at"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder keeping values exactly (no trimming; empty
    text quoted, NULL empty), so :func:`read_csv_text` reads it back."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_orders_jsonl(orders: DataFrame, path: str) -> None:
    """Write orders as JSON lines, replacing whatever the folder held.

    Times get six fractional digits and a +00:00 offset; doubles are written
    at full precision and NULL fields are written out, so reading the folder
    back with the order schema returns the same rows.
    """
    cols = [f.name for f in schemas.ORDER.fields]
    writer = orders.select(*cols).write.mode("overwrite").option("encoding", "UTF-8")
    for key, value in ORDER_JSON_OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(path)


def read_orders_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines orders with the explicit order schema."""
    return spark.read.schema(schemas.ORDER).option("timeZone", "UTC").option("mode", "PERMISSIVE").json(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date", tasks: int | None = None) -> None:
    """Write a Parquet table partitioned by one column.

    The partitions present in ``df`` are replaced and all others are kept
    (dynamic partition overwrite), so re-running a load of the same dates
    changes nothing. Files are sized by bytes: the shuffle brings a value's
    rows together, then small values share a task and a large one is split
    over as many tasks as its size needs. With ``tasks``, for tables that have few
    rows for each value, so many tasks write the values side by side instead.
    """
    out = df.repartition(tasks, partition_col) if tasks else df.hint("rebalance", F.col(partition_col))
    out.write.partitionBy(partition_col).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
