"""The order-industry fact table: building, storing and reading it.

The table lives in two folders under one root, both partitioned by ``date``:

* ``history/``: batch loads of the order history (dynamic partition
  overwrite, so reloading a date replaces it);
* ``stream/``: the enrichment stream's file sink, read through its commit
  log so that only committed micro-batches are visible.

Readers union the two. Unmatched orders of each writer go to
``history_unmatched/`` and ``stream_unmatched/``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators.customers import customer_versions
from orderpulse.operators.enrich import history_headers, matched_rows, message_headers, point_in_time_rows, unmatched_rows
from orderpulse.schemas import FACT, FACT_COLUMNS
from orderpulse.session import ensure_utc, input_state, new_work_dir, path_exists
from orderpulse.sources import tables
from orderpulse.sources.files import write_partitioned
from orderpulse.streaming.enrich import run_enrich_stored_topic, static_industry_map


@dataclass(frozen=True)
class FactStore:
    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def stream(self) -> str:
        return f"{self.root}/stream"

    @property
    def history_unmatched(self) -> str:
        return f"{self.root}/history_unmatched"

    @property
    def stream_unmatched(self) -> str:
        return f"{self.root}/stream_unmatched"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/enrich"

    @property
    def replays(self) -> str:
        return f"{self.root}/replays"

    @property
    def replays_unmatched(self) -> str:
        return f"{self.root}/replays_unmatched"

    @property
    def replay_ranges(self) -> str:
        return f"{self.root}/replay_ranges"


POSITION_COLUMNS = ["record_partition", "record_offset"]
STREAM_FACT = T.StructType(
    FACT.fields
    + [T.StructField("record_partition", T.IntegerType()), T.StructField("record_offset", T.LongType())]
)
REPLAY_FACT = T.StructType(STREAM_FACT.fields + [T.StructField("replay", T.IntegerType())])
UNMATCHED = "source string, order_id string, customer_id string, timestamp timestamp, amount double, reason string"
STREAM_UNMATCHED = f"{UNMATCHED}, record_partition int, record_offset bigint"


def replay_ranges(spark: SparkSession, store: FactStore) -> list[tuple[int, int, int, int]]:
    """Committed replays as (replay, topic partition, start, end): a small
    table with one row per replay and topic partition."""
    if not path_exists(spark, store.replay_ranges):
        return []
    rows = spark.read.parquet(store.replay_ranges).select("replay", "partition", "start", "end").collect()
    return sorted((int(r[0]), int(r[1]), int(r[2]), int(r[3])) for r in rows)


def _covers(r: tuple[int, int, int, int]) -> str:
    _, partition, start, end = r
    return f"(record_partition = {partition} AND record_offset >= {start} AND record_offset < {end})"


def replay_filters(ranges: list[tuple[int, int, int, int]]) -> tuple[str, str] | None:
    """SQL predicates applying committed replays: (stream rows to keep,
    replay rows to keep). A stream row is dropped when any replay covered
    its record; a replay row is dropped when a later replay covered it.
    Plain filters with literals: no join, whatever the table size."""
    if not ranges:
        return None
    stream_keep = "NOT (" + " OR ".join(_covers(r) for r in ranges) + ")"
    ids = ", ".join(str(i) for i in sorted({r[0] for r in ranges}))
    later = " AND ".join(f"NOT (replay < {r[0]} AND {_covers(r)})" for r in ranges)
    return stream_keep, f"replay IN ({ids}) AND {later}"


def backfill_history(
    history: DataFrame,
    industry_map: DataFrame,
    fact_path: str,
    unmatched_path: str,
) -> None:
    """Load the order history into the fact table.

    Lines equal in every column load once. The dates loaded are replaced and
    other dates are kept, so a rerun changes nothing. Unmatched lines replace
    the unmatched table.
    """
    headers = history_headers(history).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitioned(matched_rows(headers, industry_map), fact_path)
        unmatched_rows(headers, industry_map, "history").write.mode("overwrite").parquet(unmatched_path)
    finally:
        headers.unpersist()


def backfill_history_point_in_time(
    history: DataFrame,
    deliveries: DataFrame,
    fact_path: str,
    unmatched_path: str,
) -> None:
    """Load the history with each order's industries as they were when it
    was placed (the customer version valid at the order time)."""
    headers = history_headers(history)
    matched, unmatched = point_in_time_rows(headers, customer_versions(deliveries))
    write_partitioned(matched, fact_path)
    unmatched.write.mode("overwrite").parquet(unmatched_path)


def read_fact_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one date-partitioned fact folder (batch or stream written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FACT)
    return spark.read.schema(FACT).parquet(path).select(*FACT_COLUMNS)


def read_stream_facts(spark: SparkSession, store: FactStore) -> DataFrame:
    """The stream's committed fact rows, with replayed ranges of the topic
    replaced by their replay's rows."""
    filters = replay_filters(replay_ranges(spark, store))
    if filters is None:
        return read_fact_folder(spark, store.stream)
    stream_keep, replay_keep = filters
    stream = spark.read.schema(STREAM_FACT).parquet(store.stream).where(F.expr(stream_keep))
    replays = spark.read.schema(REPLAY_FACT).parquet(store.replays).where(F.expr(replay_keep))
    return stream.select(*FACT_COLUMNS).unionByName(replays.select(*FACT_COLUMNS))


def read_facts(spark: SparkSession, store: FactStore) -> DataFrame:
    """The whole fact table: history loads plus the stream's committed rows."""
    return read_fact_folder(spark, store.history).unionByName(read_stream_facts(spark, store))


def replay_into_store(
    spark: SparkSession,
    store: FactStore,
    records: DataFrame,
    industry_map: DataFrame,
    ranges: dict[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """Re-enrich a bounded offset range of the topic and replace the
    stream's rows of those records with the result.

    ``records`` is a batch read of the topic (``sources.kafka.topic_range``
    or a stored copy), matched or not; ``ranges`` maps a topic partition to (start
    inclusive, end exclusive), by default every record given. The replay's
    rows are written first and its ranges last: the ranges commit the
    replay, so readers see either the old rows of those records or the new
    ones. Returns the replay's rows.
    """
    from orderpulse.sources.kafka import in_offset_range

    if not ranges:
        bounds = records.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
        ranges = {int(p): (int(lo), int(hi) + 1) for p, lo, hi in bounds}
    done = replay_ranges(spark, store)
    replay = (max(r[0] for r in done) + 1) if done else 1
    positioned = in_offset_range(records, ranges).withColumnRenamed("partition", "record_partition").withColumnRenamed(
        "offset", "record_offset"
    )
    headers = message_headers(positioned, keep=POSITION_COLUMNS)
    rows = matched_rows(headers, industry_map, keep=POSITION_COLUMNS).withColumn("replay", F.lit(replay))
    unmatched = unmatched_rows(headers, industry_map, "stream", keep=POSITION_COLUMNS).withColumn("replay", F.lit(replay))
    for part, path, folders in ((rows, store.replays, ["replay", "date"]), (unmatched, store.replays_unmatched, ["replay"])):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)
    committed = spark.createDataFrame(
        [(replay, p, s, e) for p, (s, e) in sorted(ranges.items())], "replay int, partition int, start bigint, end bigint"
    )
    committed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("replay").parquet(
        store.replay_ranges
    )
    return spark.read.schema(REPLAY_FACT).parquet(store.replays).where(F.col("replay") == replay).select(*FACT_COLUMNS)


def read_unmatched(spark: SparkSession, store: FactStore) -> DataFrame:
    """Unmatched orders of history and stream, with those of replayed records
    taken from their latest replay."""
    parts = []
    if path_exists(spark, store.history_unmatched):
        parts.append(spark.read.schema(UNMATCHED).parquet(store.history_unmatched))
    filters = replay_filters(replay_ranges(spark, store))
    if path_exists(spark, store.stream_unmatched):
        stream = spark.read.schema(STREAM_UNMATCHED).parquet(store.stream_unmatched)
        parts.append(stream.where(F.expr(filters[0])) if filters else stream)
    if filters:
        parts.append(spark.read.schema(f"{STREAM_UNMATCHED}, replay int").parquet(store.replays_unmatched).where(F.expr(filters[1])))
    columns = ["source", "order_id", "customer_id", "timestamp", "amount", "reason"]
    return reduce(DataFrame.union, [part.select(*columns) for part in parts])


def build_fact_store(spark: SparkSession, base: str, root: str | None = None, stream_customers: DataFrame | None = None) -> FactStore:
    """Build the fact table from the stored inputs under ``base``: backfill
    the history and drain the stored topic through the enrichment stream.

    ``stream_customers`` are the deliveries that the stream knows, by default
    all of them."""
    ensure_utc(spark)
    store = FactStore(root or new_work_dir(spark, "facts"))
    deliveries = tables.customer_batches(spark, base)
    industry_map = static_industry_map(spark, deliveries, f"{store.root}/_industry_map")
    backfill_history(tables.order_history(spark, base), industry_map, store.history, store.history_unmatched)
    if stream_customers is not None:
        industry_map = static_industry_map(spark, stream_customers)
    run_enrich_stored_topic(spark, base, store.stream, store.stream_unmatched, store.checkpoint, industry_map=industry_map)
    return store


_STORES: dict[tuple[str, ...], FactStore] = {}


def fact_store(spark: SparkSession, base: str) -> FactStore:
    """The fact table built from ``base``, built once per application."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), input_state(spark, base))
    store = _STORES.get(key)
    if store is None or not path_exists(spark, store.history):
        store = build_fact_store(spark, base)
        _STORES[key] = store
    return store


def facts(spark: SparkSession, base: str) -> DataFrame:
    """The fact rows built from the inputs under ``base``."""
    return read_facts(spark, fact_store(spark, base))


def register_store(spark: SparkSession, name: str, store: FactStore) -> DataFrame:
    """Register a fact store's folders (with its committed replays) as one
    catalog table and return it by name."""
    from orderpulse.sources.catalog import register_fact_table

    predicates = replay_filters(replay_ranges(spark, store))
    return register_fact_table(
        spark, name, store.history, store.stream, store.replays if predicates else None, predicates
    )


def industry_map_of(spark: SparkSession, store: FactStore) -> DataFrame:
    """The customer industry map the store was built with."""
    return spark.read.parquet(f"{store.root}/_industry_map")
