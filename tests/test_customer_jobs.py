"""Customer-delivery jobs against their reference SQL on the stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import customers as C
from orderpulse.schemas import CUSTOMER_DELIVERY
from orderpulse.sources import customer_log as log
from tests.support import assert_same_rows, spark_rows


def _deliveries(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id string, company_name string, specialized_industries string, delivered_at timestamp"
    )


T1, T2, T3 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1, 18), dt.datetime(2025, 1, 2, 6)

# Made-up deliveries: repeats, a same-delivery conflict, NULLs, dirty ids and lists.
ROWS = [
    ("0000000001", "Acme", "Food", T1),
    ("0000000001", "Acme", "Food", T1),
    ("0000000002", "Beta", None, T1),
    ("0000000002", "Beta", "Polymer", T1),
    (" 0000000003", "Gamma", "Food; Cosmetics;", T1),
    ("0000000001", "Acme", "Food", T2),
    ("0000000001", "Acme Ltd", "Food", T3),
    ("0000000002", None, "Polymer;Polymer", T3),
    ("4", "Delta", "", T3),
]


def test_upserting_deliveries_one_by_one_equals_current(spark):
    df = _deliveries(spark, ROWS)
    table = _deliveries(spark, [])
    for t in (T3, T1, T2, T1):
        table = C.upsert_delivery(table, df.where(df.delivered_at == t))
    assert sorted(spark_rows(table)) == sorted(spark_rows(C.current_customers(df)))


def test_versions_and_bridge_edges(spark):
    df = _deliveries(spark, ROWS)
    versions = spark_rows(C.customer_versions(df).orderBy("customer_id", "valid_from"))
    assert versions == [
        (" 0000000003", "Gamma", "Food; Cosmetics;", T1, None),
        ("0000000001", "Acme", "Food", T1, T3),
        ("0000000001", "Acme Ltd", "Food", T3, None),
        ("0000000002", "Beta", "Polymer", T1, T3),
        ("0000000002", None, "Polymer;Polymer", T3, None),
        ("4", "Delta", "", T3, None),
    ]
    bridge = spark_rows(C.customer_bridge(C.current_customers(df)))
    assert_same_rows(
        bridge,
        [
            (" 0000000003", "Food"),
            (" 0000000003", " Cosmetics"),
            (" 0000000003", ""),
            ("0000000001", "Food"),
            ("0000000002", "Polymer"),
            ("0000000002", "Polymer"),
        ],
    )
    summary = spark_rows(C.delivery_summary(df).orderBy("delivered_at"))
    assert summary == [(T1, 5, 1, 3, 3, 0, 0), (T2, 1, 0, 1, 0, 0, 1), (T3, 3, 0, 3, 1, 2, 0)]


def test_merging_deliveries_one_by_one_equals_versions(spark):
    df = _deliveries(spark, ROWS)
    versions = spark.createDataFrame(
        [], "customer_id string, company_name string, specialized_industries string, valid_from timestamp, valid_to timestamp"
    )
    summaries = []
    for t in (T1, T2, T3):
        delivery = df.where(df.delivered_at == t)
        summaries += spark_rows(C.summarize_delivery(versions, delivery))
        versions = C.merge_delivery(versions, delivery).checkpoint(eager=True)
    again = C.merge_delivery(versions, df.where(df.delivered_at == T3))
    assert_same_rows(spark_rows(versions), spark_rows(C.customer_versions(df)))
    assert_same_rows(spark_rows(again), spark_rows(versions))
    assert summaries == spark_rows(C.delivery_summary(df).orderBy("delivered_at"))


def test_loading_deliveries_one_at_a_time(spark, tmp_dir):
    """After each delivery the tables equal those made from all deliveries at once."""
    df = _deliveries(spark, ROWS)
    path = os.path.join(tmp_dir, "log")
    for t in (T1, T2, T3, T3):
        log.load_delivery(spark, path, df.where(df.delivered_at == t), t)
        stored, so_far = log.read_log(spark, path), df.where(df.delivered_at <= t)
        assert_same_rows(spark_rows(log.current_from_log(stored)), spark_rows(C.current_customers(so_far)))
        assert_same_rows(spark_rows(log.versions_from_log(stored)), spark_rows(C.customer_versions(so_far)))
        assert_same_rows(spark_rows(log.summaries_from_log(stored)), spark_rows(C.delivery_summary(so_far)))
        last = log.states_from_log(stored).where(F.col("delivered_at") == t).first()
        assert (last.current_rows, last.version_rows) == (C.current_customers(so_far).count(), C.customer_versions(so_far).count())


def test_a_delivery_loads_without_a_join_to_the_known_customers(spark, tmp_dir, monkeypatch):
    # Made-up deliveries: one customer changes, one without an id stays, one is new.
    times = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)]
    rows = [[("1", "A", "x"), (None, "N", None)], [("1", "B", "x"), (None, "N", None), ("2", "C", None)]]
    loads = [spark.createDataFrame([(*r, at) for r in part], CUSTOMER_DELIVERY) for part, at in zip(rows, times)]

    def no_join(*args, **kwargs):
        raise AssertionError("known customers are joined")

    monkeypatch.setattr(type(loads[0]), "join", no_join)
    for part, at in zip(loads, times):
        log.load_delivery(spark, f"{tmp_dir}/log", part, at)
    last = log.read_log(spark, f"{tmp_dir}/log").where(F.col("delivered_at") == times[1])
    assert {(r.customer_id, r.company_name, r.versions, r.is_new) for r in last.collect()} == {("1", "B", 2, False), (None, "N", 1, False), ("2", "C", 1, True)}
