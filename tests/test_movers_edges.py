"""Window bounds, fan-out, ties and unmatched orders on hand-made rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import customers as C
from orderpulse.operators import movers as M
from orderpulse.operators.enrich import matched_rows, message_headers, unmatched_rows
from tests.support import assert_same_rows, spark_rows

AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)

# Made-up customers and orders around the window bounds.
CUSTOMERS = [
    ("c1", "One", "Food"),
    ("c2", "Two", "Cosmetics;Pharmaceuticals"),
    ("c3", "Three", "Polymer"),
    ("c4", "Four", "Oil&Gas"),
    ("c5", "Five", ""),
]
ORDERS = [
    ("o1", "c1", 1000.0, "2024-03-01T00:00:00"),
    ("o2", "c1", 9999.0, "2024-02-29T23:59:59.999999"),
    ("o3", "c1", 100.0, "2024-03-30T12:00:00"),
    ("o4", "c2", 50.0, "2024-03-30T11:59:59.999999"),
    ("o5", "c2", 250.0, "2024-03-31T06:00:00+00:00"),
    ("o6", "c3", 70.0, "2024-03-15T00:00:00"),
    ("o7", "c4", 40.0, "2024-03-31T12:00:00Z"),
    ("o8", "c1", 7777.0, "2024-03-31T12:00:00.000001"),
    ("o9", "c5", 10.0, "2024-03-31T01:00:00"),
    ("o10", "c9", 20.0, "2024-03-31T02:00:00"),
]


@pytest.fixture()
def records(spark):
    rows = []
    for i, (oid, cid, amount, ts) in enumerate(ORDERS):
        payload = {"order_id": oid, "customer_id": cid, "order_lines": [], "amount": amount, "timestamp": ts}
        rows.append((json.dumps(payload).encode(), 0, i))
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


@pytest.fixture()
def industry_map(spark):
    batches = spark.createDataFrame(
        [(c, n, s, dt.datetime(2024, 1, 1)) for c, n, s in CUSTOMERS],
        "customer_id string, company_name string, specialized_industries string, delivered_at timestamp",
    )
    return C.customer_industry_map(C.current_customers(batches))


def test_window_bounds_fan_out_and_ties(records, industry_map):
    facts = matched_rows(message_headers(records), industry_map)
    averages = {r[0]: r for r in spark_rows(M.industry_window_averages(facts, AS_OF))}
    assert averages["Food"][2] == 550.0 and averages["Food"][4] == 100.0
    assert averages["Cosmetics"][2] == 150.0 and averages["Cosmetics"][4] == 250.0
    assert averages["Pharmaceuticals"][2] == 150.0
    assert averages["Oil&Gas"][2] == 40.0 and averages["Oil&Gas"][4] == 40.0
    assert averages["Polymer"][3] == 0 and averages["Polymer"][5] is None
    top = spark_rows(M.top_industry_movers(facts, AS_OF))
    assert top == [("Food", 450.0), ("Cosmetics", 100.0), ("Pharmaceuticals", 100.0)]


def test_unmatched_reasons(records, industry_map):
    headers = message_headers(records)
    unmatched = spark_rows(unmatched_rows(headers, industry_map, "stream").select("order_id", "reason"))
    assert_same_rows(unmatched, [("o9", "no_industry"), ("o10", "unknown_customer")])
    matched = matched_rows(headers, industry_map).select("order_id").distinct().count()
    assert matched + len(unmatched) == len(ORDERS)


def test_backtest_equals_single_runs(spark, records, industry_map):
    facts = matched_rows(message_headers(records), industry_map).cache()
    first, last = dt.date(2024, 3, 20), dt.date(2024, 4, 1)
    got = spark_rows(M.movers_backtest(facts, first, last, days=30, hours=24, k=3))
    expected = []
    day = first
    while day <= last:
        as_of = dt.datetime.combine(day, dt.time())
        for rank, (industry, diff) in enumerate(spark_rows(M.top_industry_movers(facts, as_of)), 1):
            expected.append((as_of, rank, industry, diff))
        day += dt.timedelta(days=1)
    assert_same_rows(got, expected)


def test_sliding_equals_direct_windows(spark, records, industry_map):
    facts = matched_rows(message_headers(records), industry_map).cache()
    first_end, last_end = dt.datetime(2024, 3, 30, 10), dt.datetime(2024, 3, 31, 13)
    got = spark_rows(M.sliding_hourly_averages(facts, first_end, last_end))
    expected = []
    end = first_end
    while end <= last_end:
        window = facts.where(
            (F.col("timestamp") >= F.lit(end - dt.timedelta(hours=24))) & (F.col("timestamp") <= F.lit(end))
        )
        for industry, rows, avg in spark_rows(window.groupBy("industry").agg(F.count(F.lit(1)), F.avg("amount"))):
            expected.append((end, industry, rows, avg))
        end += dt.timedelta(hours=1)
    assert_same_rows(got, expected)
