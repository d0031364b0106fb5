"""Streams over topic records split into files: stream equals batch,
restarts add nothing, new files and new customer deliveries are picked up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.customers import current_customers, customer_industry_map, customer_versions
from orderpulse.operators.enrich import matched_rows, message_headers, point_in_time_rows
from orderpulse.schemas import FACT_COLUMNS, TOPIC_RECORD
from orderpulse.sources import tables
from orderpulse.streaming.enrich import start_enrichment, start_refreshing_enrichment
from tests.support import assert_same_rows, spark_rows


def _write_split(records, folder, lo, hi):
    part = records.where((F.col("offset") >= lo) & (F.col("offset") < hi))
    part.coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(folder)


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_enrichment_stream_equals_batch_and_restarts_cleanly(spark, base, tmp_dir):
    records = tables.order_messages(spark, base)
    offsets = sorted(r[0] for r in records.select("offset").collect())
    cut1, cut2 = offsets[len(offsets) // 3], offsets[2 * len(offsets) // 3]
    src = os.path.join(tmp_dir, "topic")
    _write_split(records, src, 0, cut1)
    _write_split(records, src, cut1, cut2)
    industry_map = customer_industry_map(current_customers(tables.customer_batches(spark, base))).cache()
    out, unmatched, ck = (os.path.join(tmp_dir, p) for p in ("facts", "unmatched", "ck"))

    _drain(start_enrichment(_stream(spark, src), industry_map, out, unmatched, ck))
    first = spark.read.parquet(out).count()
    _drain(start_enrichment(_stream(spark, src), industry_map, out, unmatched, ck))
    assert spark.read.parquet(out).count() == first

    _write_split(records, src, cut2, offsets[-1] + 1)
    _drain(start_enrichment(_stream(spark, src), industry_map, out, unmatched, ck))
    streamed = spark_rows(spark.read.parquet(out).select(*FACT_COLUMNS))
    batch = spark_rows(matched_rows(message_headers(records), industry_map))
    assert_same_rows(streamed, batch)
    # Every record is either matched (one or more fact rows) or unmatched.
    n_unmatched = spark.read.parquet(unmatched).count()
    known = industry_map.where(F.col("industry").isNotNull()).select(F.col("known_id").alias("customer_id")).distinct()
    n_matched_records = message_headers(records).join(known, "customer_id", "left_semi").count()
    assert n_unmatched + n_matched_records == records.count()


def test_refreshing_enrichment_picks_up_new_deliveries(spark, base, tmp_dir):
    records = tables.order_messages(spark, base)
    deliveries = tables.customer_batches(spark, base)
    cut = dt.datetime(2026, 1, 3)
    src, dsrc = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "deliveries")
    records.where(F.col("timestamp") < F.lit(cut)).coalesce(1).write.parquet(src)
    deliveries.where(F.col("delivered_at") < F.lit(cut)).write.parquet(dsrc)

    def reader():
        return spark.read.parquet(dsrc)

    out, unmatched, ck = (os.path.join(tmp_dir, p) for p in ("facts", "unmatched", "ck"))
    _drain(start_refreshing_enrichment(_stream(spark, src), reader, out, unmatched, ck))
    records.where(F.col("timestamp") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(src)
    deliveries.where(F.col("delivered_at") >= F.lit(cut)).write.mode("append").parquet(dsrc)
    _drain(start_refreshing_enrichment(_stream(spark, src), reader, out, unmatched, ck))
    _drain(start_refreshing_enrichment(_stream(spark, src), reader, out, unmatched, ck))

    got = spark_rows(spark.read.parquet(out).select(*FACT_COLUMNS))
    headers = message_headers(records.withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
    expected, _ = point_in_time_rows(headers, customer_versions(deliveries), at="arrival")
    assert_same_rows(got, spark_rows(expected))


def test_stored_topic_enrichment_from_a_starting_offset(spark, base, tmp_dir):
    from orderpulse.streaming.enrich import run_enrich_stored_topic

    records = tables.order_messages(spark, base)
    bounds = records.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
    starts = {p: (lo + hi) // 2 for p, lo, hi in bounds}
    industry_map = customer_industry_map(current_customers(tables.customer_batches(spark, base))).cache()
    out, unmatched, ck = (os.path.join(tmp_dir, p) for p in ("facts", "unmatched", "ck"))
    run_enrich_stored_topic(spark, base, out, unmatched, ck, industry_map=industry_map, starting_offsets=starts)
    cond = None
    for p, start in starts.items():
        c = (F.col("partition") != p) | (F.col("offset") >= start)
        cond = c if cond is None else cond & c
    expected = matched_rows(message_headers(records.where(cond)), industry_map)
    assert_same_rows(spark_rows(spark.read.parquet(out).select(*FACT_COLUMNS)), spark_rows(expected))


def test_replay_replaces_the_stream_rows_of_its_records(spark, base, tmp_dir):
    from orderpulse.plans.facts import build_fact_store, read_stream_facts, register_store, replay_into_store

    store = build_fact_store(spark, base, root=os.path.join(tmp_dir, "store"))
    records = tables.order_messages(spark, base)
    before = spark_rows(read_stream_facts(spark, store))
    bounds = records.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
    lower = {p: (lo, (lo + hi) // 2) for p, lo, hi in bounds}
    # A made-up industry map in which every known customer gained one industry.
    base_map = spark.read.parquet(f"{store.root}/_industry_map")
    extra = base_map.where(F.col("industry").isNotNull()).select("known_id").distinct().withColumn("industry", F.lit("Extra"))
    changed_map = base_map.unionByName(extra)
    replayed = replay_into_store(spark, store, records, changed_map, lower)
    after = read_stream_facts(spark, store)

    in_lower = None
    for p, (s, e) in lower.items():
        c = (F.col("partition") == p) & (F.col("offset") >= s) & (F.col("offset") < e)
        in_lower = c if in_lower is None else in_lower | c
    expected_new = matched_rows(message_headers(records.where(in_lower)), changed_map)
    expected_old = matched_rows(message_headers(records.where(~in_lower)), base_map)
    assert_same_rows(spark_rows(replayed), spark_rows(expected_new))
    assert_same_rows(spark_rows(after), spark_rows(expected_new.unionByName(expected_old)))
    assert len(spark_rows(after)) > len(before)

    # Replaying the same range with the original map restores the rows.
    replay_into_store(spark, store, records, base_map, lower)
    assert_same_rows(spark_rows(read_stream_facts(spark, store)), before)
    table = register_store(spark, "order_industry_replay_check", store)
    assert_same_rows(spark_rows(table), spark_rows(
        spark.read.parquet(store.history).select(*FACT_COLUMNS).unionByName(read_stream_facts(spark, store))
    ))
