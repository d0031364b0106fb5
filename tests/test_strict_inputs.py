"""Payloads, rows and deliveries that are nearly right; all made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from orderpulse.operators.enrich import history_headers
from orderpulse.operators.insights import amount_anomalies, segment_customers
from orderpulse.operators.orders import dedup_orders
from orderpulse.schemas import FACT, ORDER
from orderpulse.streaming.enrich import await_all

GOOD = '{"order_id":"a","customer_id":"c","order_lines":[{"product_id":"p","volume":1,"price":2.0}],"amount":2.0,"timestamp":"2026-01-01T00:00:00"}'


def test_rows_that_differ_in_empty_lines_or_missing_fields_stay_apart(spark):
    line = ("p", 1, 2.0)
    variants = [None, [], [None], [(None, None, None)], [line], [line, (None, None, None)], [("p", None, 2.0)], [(None, 1, 2.0)]]
    at = dt.datetime(2025, 11, 1)
    rows = [("a", "c", lines, 2.0, at) for lines in variants] + [("b", "c", [line], 2.0, at)] * 2
    history = spark.createDataFrame(rows, ORDER)
    assert history_headers(history).count() == len(variants) + 1
    clean, conflicts = dedup_orders(history)
    assert [r.order_id for r in clean.collect()] == ["b"]
    assert conflicts.count() >= len(variants)


def test_small_groups_and_equal_amounts_in_anomalies(spark):
    at = dt.datetime(2025, 11, 1)
    rows = [(str(i), "c", at, at.date(), 900.0 if i == 9 else 10.0, "Food") for i in range(10)] + [("x", "d", at, at.date(), 5.0, "Food")]
    found = {r.order_id: r.is_anomaly for r in amount_anomalies(spark.createDataFrame(rows, FACT)).collect()}
    assert found == {str(i): i == 9 for i in range(10)} | {"x": None}


def test_segments_with_negative_amounts(spark):
    rows = [(f"c{i}", i + 1, -50.0 if i % 2 else 100.0, 2.0, 0.5) for i in range(12)]
    features = spark.createDataFrame(rows, "customer_id string, orders bigint, amount_avg double, lines_avg double, product_breadth double")
    assert segment_customers(features, k=2).where("segment IS NOT NULL").count() == 12


def test_a_failed_query_stops_the_others():
    class Query:
        def __init__(self, error):
            self.error, self.isActive = error, error is None

        def awaitTermination(self, timeout=None):
            return not self.isActive

        def exception(self):
            return self.error

        def stop(self):
            self.isActive = False

    running, failed = Query(None), Query(ValueError("lost"))
    with pytest.raises(ValueError, match="lost"):
        await_all([running, failed])
    assert not running.isActive
