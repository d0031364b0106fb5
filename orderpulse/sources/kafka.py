"""The order topic: reading records as a stream or a bounded batch, and
publishing orders as records.

Spark's Kafka connector needs the ``spark-sql-kafka`` package on the
classpath. The record layout it returns is ``schemas.TOPIC_RECORD``; stored
copies of a topic in that layout (Parquet files) can stand in for a live
broker through :func:`orderpulse.sources.tables.stream_table`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.orders import serialize_order
from orderpulse.schemas import TOPIC_RECORD


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | dict = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Subscribe to one topic as a stream of records.

    ``starting_offsets`` is 'earliest', 'latest' or a per-partition dict
    {topic: {partition: offset}}; it only matters for a new checkpoint.
    ``min_partitions`` splits a busy topic partition over several tasks.
    The stream fails when offsets it has not read yet are gone, unless
    ``failOnDataLoss="false"`` is among the options.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets))
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in TOPIC_RECORD.fields])


def topic_range(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: dict | str = "earliest",
    ending_offsets: dict | str = "latest",
) -> DataFrame:
    """Read a bounded offset range of a topic as a batch DataFrame."""
    def enc(o):
        return o if isinstance(o, str) else json.dumps(o)

    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", enc(starting_offsets))
        .option("endingOffsets", enc(ending_offsets))
        .load()
        .select(*[f.name for f in TOPIC_RECORD.fields])
    )


def in_offset_range(records: DataFrame, ranges: dict[int, tuple[int, int]] | None) -> DataFrame:
    """Keep records whose offset lies in [start, end) of their partition.

    ``ranges`` maps partition to (start inclusive, end exclusive); None
    keeps every record. On stored copies of a topic the bounds are plain
    column filters and reach the Parquet scan.
    """
    if not ranges:
        return records
    cond = None
    for partition, (start, end) in ranges.items():
        c = (F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(start)) & (F.col("offset") < F.lit(end))
        cond = c if cond is None else (cond | c)
    return records.where(cond)


def order_records(orders: DataFrame, topic: str = "orders") -> DataFrame:
    """Orders as keyless topic records: UTF-8 JSON value, one per order."""
    return orders.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(serialize_order(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Deliver records to the topic in one batch write."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
