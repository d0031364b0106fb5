"""The enrichment stream: topic records to the order-industry table.

Two append-only queries read the same source: one writes matched fact rows
as Parquet partitioned by date, the other writes unmatched orders. Both use
Spark's file sink, whose commit log makes each micro-batch land exactly once,
so a restart on the same checkpoint neither repeats nor loses rows. No
watermark is used: late records are kept and land in their event date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators.customers import current_customers, customer_industry_map, customer_versions
from orderpulse.operators.enrich import (
    matched_rows,
    message_headers,
    point_in_time_rows,
    unmatched_rows,
)
from orderpulse.schemas import CUSTOMER_DELIVERY, FACT_COLUMNS
from orderpulse.sources import kafka, tables
from orderpulse.sources.files import literal_path, read_customer_deliveries
from orderpulse.session import new_work_dir, path_exists


def _apply_trigger(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger)


def start_enrichment(
    records: DataFrame,
    industry_map: DataFrame,
    fact_path: str,
    unmatched_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "enrich",
) -> list[StreamingQuery]:
    """Start the matched and unmatched queries over a stream of records.

    ``industry_map`` is a static DataFrame (see
    :func:`orderpulse.operators.customers.customer_industry_map`);
    ``trigger`` is passed to ``DataStreamWriter.trigger``, by default
    ``availableNow`` (drain the available input, then stop).
    """
    positioned = records.withColumnRenamed("partition", "record_partition").withColumnRenamed("offset", "record_offset")
    headers = message_headers(positioned, keep=["record_partition", "record_offset"])
    # All rows keep the position of their record, so a replay of a range of
    # the topic can replace exactly the rows those records produced.
    matched = matched_rows(headers, industry_map, keep=["record_partition", "record_offset"])
    unmatched = unmatched_rows(headers, industry_map, "stream", keep=["record_partition", "record_offset"])
    q1 = _apply_trigger(
        matched.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", f"{checkpoint}/matched")
        .partitionBy("date")
        .outputMode("append")
        .queryName(f"{name}_matched"),
        trigger,
    ).start()
    q2 = _apply_trigger(
        unmatched.writeStream.format("parquet")
        .option("path", unmatched_path)
        .option("checkpointLocation", f"{checkpoint}/unmatched")
        .outputMode("append")
        .queryName(f"{name}_unmatched"),
        trigger,
    ).start()
    return [q1, q2]


def static_industry_map(spark: SparkSession, deliveries: DataFrame, location: str | None = None) -> DataFrame:
    """The customer industry map computed once and stored as Parquet (by
    default in a fresh folder below the shared working root).

    Micro-batches join against the stored table instead of re-aggregating
    every delivery, and the stored files give Catalyst a real size, so the
    map is broadcast only when it is under the broadcast threshold.
    """
    location = location or new_work_dir(spark, "industry-map")
    customer_industry_map(current_customers(deliveries)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def run_enrich_order_stream(
    spark: SparkSession,
    topic: str,
    servers: str,
    customers_location: str,
    output: str,
    unmatched_output: str,
    checkpoint: str,
    starting_offsets: str | dict = "earliest",
    trigger: dict | None = None,
    await_termination: bool = True,
    customers_format: str = "parquet",
) -> list[StreamingQuery]:
    """Entry point of the live enrichment: Kafka topic to the fact table.

    ``customers_location`` holds the customer deliveries as rows of text
    (customer_id, company_name, specialized_industries, delivered_at): in
    Parquet files, read once at the start, or, with ``customers_format="csv"``,
    in a folder of headed CSV files (see :func:`customer_file_reader`), where
    each new file counts from its delivery on.
    """
    records = kafka.topic_stream(spark, servers, topic, starting_offsets)
    if customers_format == "csv":
        queries = [start_file_enrichment(records, customers_location, output, unmatched_output, checkpoint, trigger)]
    else:
        deliveries = spark.read.format(customers_format).load(customers_location)
        queries = start_enrichment(records, static_industry_map(spark, deliveries), output, unmatched_output, checkpoint, trigger)
    if await_termination:
        await_all(queries)
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries end; when one fails, stop the others and raise its error."""
    try:
        while active := [q for q in queries if q.isActive]:
            active[0].awaitTermination(1)
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def run_enrich_stored_topic(
    spark: SparkSession,
    base: str,
    output: str,
    unmatched_output: str,
    checkpoint: str,
    industry_map: DataFrame | None = None,
    trigger: dict | None = None,
    starting_offsets: dict[int, int] | None = None,
) -> None:
    """The same enrichment over a stored copy of the topic under ``base``,
    drained with an ``availableNow`` trigger. ``starting_offsets`` maps a
    topic partition to its first offset to read (others are read whole)."""
    records = tables.stream_table(spark, base, "order_messages")
    if starting_offsets:
        keep = None
        for partition, start in starting_offsets.items():
            c = (F.col("partition") != F.lit(partition)) | (F.col("offset") >= F.lit(start))
            keep = c if keep is None else keep & c
        records = records.where(keep)
    if industry_map is None:
        industry_map = static_industry_map(spark, tables.customer_batches(spark, base))
    await_all(start_enrichment(records, industry_map, output, unmatched_output, checkpoint, trigger))


def customer_file_reader(spark: SparkSession, folder: str, table: str, line_breaks: bool = False) -> Callable[[], DataFrame]:
    """A function that gives all customer deliveries of a folder of CSV files.

    Each call loads only the files that arrived since the last one into
    ``table``, so earlier files are parsed once, also after a restart. A file
    is listed as loaded after its rows are stored: one whose load was
    interrupted is loaded again, and repeated rows of a delivery change
    nothing. Files must be moved into the folder complete.
    """
    rows, names = f"{table}/rows", f"{table}/files"

    def read() -> DataFrame:
        listed = set(spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles())
        loaded = {r[0] for r in spark.read.parquet(names).collect()} if path_exists(spark, names) else set()
        if new := sorted(listed - loaded):
            read_customer_deliveries(spark, [literal_path(f) for f in new], line_breaks).write.mode("append").parquet(rows)
            spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(names)
        if not path_exists(spark, rows):
            return spark.createDataFrame([], CUSTOMER_DELIVERY)
        return spark.read.schema(CUSTOMER_DELIVERY).parquet(rows)

    return read


def refreshing_enrichment_batch(
    deliveries_reader: Callable[[], DataFrame],
    fact_path: str,
    unmatched_path: str,
):
    """A ``foreachBatch`` function that enriches each micro-batch against the
    customer deliveries present when the batch runs.

    ``deliveries_reader()`` re-reads the stored deliveries, so a new one is
    picked up without a restart. Versions are formed only for the customers of
    the batch's orders. Each record is matched against the customer version
    valid at the record's arrival time (its ``timestamp`` column), so results do
    not depend on batch boundaries. Output partitions are keyed by (date,
    batch), and a replayed batch replaces exactly its own files.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        headers = message_headers(batch.withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
        ordering = headers.select("customer_id").distinct()
        versions = customer_versions(deliveries_reader().join(ordering, "customer_id", "left_semi"))
        matched, unmatched = point_in_time_rows(headers, versions, at="arrival")
        unmatched = unmatched.withColumn("source", F.lit("stream"))
        tagged = matched.select(*FACT_COLUMNS).withColumn("batch", F.lit(batch_id))
        (
            tagged.hint("rebalance", F.col("date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch")
            .parquet(fact_path)
        )
        (
            unmatched.withColumn("batch", F.lit(batch_id))
            .hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(unmatched_path)
        )
        batch.unpersist()

    return process


def start_refreshing_enrichment(
    records: DataFrame,
    deliveries_reader,
    fact_path: str,
    unmatched_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrichment that notices new customer deliveries without restarting."""
    writer = records.writeStream.foreachBatch(
        refreshing_enrichment_batch(deliveries_reader, fact_path, unmatched_path)
    ).option("checkpointLocation", checkpoint)
    return _apply_trigger(writer, trigger).start()


def start_file_enrichment(
    records: DataFrame, customer_files: str, fact_path: str, unmatched_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Enrichment with the customers of a folder of CSV files, new files
    included as they arrive. Their rows are kept below the checkpoint."""
    reader = customer_file_reader(records.sparkSession, customer_files, f"{checkpoint}/customers", line_breaks=True)
    return start_refreshing_enrichment(records, reader, fact_path, unmatched_path, f"{checkpoint}/records", trigger)
