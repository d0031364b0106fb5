"""Order jobs against their reference SQL, plus round trips."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from orderpulse import schemas
from orderpulse.plans import order_jobs as J
from orderpulse.sources import tables
from tests.support import assert_same_rows, compare_with_sql, spark_rows

CASES = [
    (J.dedup_order_history, J.DEDUP_ORDER_HISTORY_SQL),
    (J.dedup_order_conflicts, J.DEDUP_ORDER_CONFLICTS_SQL),
    (J.order_lines_flat, J.ORDER_LINES_FLAT_SQL),
    (J.order_amount_check, J.ORDER_AMOUNT_CHECK_SQL),
    (J.order_size_distribution, J.ORDER_SIZE_DISTRIBUTION_SQL),
    (J.daily_revenue, J.DAILY_REVENUE_SQL),
    (J.customer_order_stats, J.CUSTOMER_ORDER_STATS_SQL),
    (J.top_customers_by_amount, J.TOP_CUSTOMERS_BY_AMOUNT_SQL),
    (J.customer_first_order, J.CUSTOMER_FIRST_ORDER_SQL),
    (J.inactive_customers, J.INACTIVE_CUSTOMERS_SQL),
    (J.orders_before_customer_known, J.ORDERS_BEFORE_CUSTOMER_KNOWN_SQL),
    (J.export_orders_jsonl, J.EXPORT_ORDERS_JSONL_SQL),
    (J.orders_with_customer_as_of, J.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    (J.backfill_point_in_time, J.BACKFILL_POINT_IN_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, job, sql):
    compare_with_sql(job(spark, base), base, sql)


def test_dedup_splits_every_row(spark, base):
    history = tables.order_history(spark, base).where(F.col("order_id").isNotNull())
    clean = J.dedup_order_history(spark, base)
    conflicts = J.dedup_order_conflicts(spark, base)
    clean_ids = {r[0] for r in clean.select("order_id").collect()}
    conflict_ids = {r[0] for r in conflicts.select("order_id").distinct().collect()}
    assert not clean_ids & conflict_ids
    assert clean_ids | conflict_ids == {r[0] for r in history.select("order_id").distinct().collect()}
    assert clean.count() == len(clean_ids)


def test_published_records_parse_back(spark, base):
    records = J.publish_orders_to_topic(spark, base)
    assert records.where(F.col("key").isNotNull()).count() == 0
    parsed = records.select(F.from_json(F.decode("value", "UTF-8"), schemas.ORDER).alias("o")).select("o.*")
    expected = tables.order_history(spark, base).where(F.col("order_id").isNotNull())
    assert_same_rows(spark_rows(parsed), spark_rows(expected))


def test_dedup_tells_rows_apart_that_differ_only_by_nulls(spark):
    import datetime as dt

    from orderpulse.operators import orders as O

    t = dt.datetime(2026, 1, 1)
    # Made-up rows: o1 copies agree; o2 differs by where a NULL sits;
    # o3 differs only inside a line; o4 has NULL and empty lines.
    rows = [
        ("o1", "c", [("p", 1, 2.0)], 2.0, t),
        ("o1", "c", [("p", 1, 2.0)], 2.0, t),
        ("o2", "c", None, None, t),
        ("o2", None, None, None, t),
        ("o3", "c", [("p", 1, None)], 2.0, t),
        ("o3", "c", [("p", None, 1.0)], 2.0, t),
        ("o4", "c", None, 2.0, t),
        ("o4", "c", [], 2.0, t),
        (None, "c", [], 1.0, t),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_lines array<struct<product_id:string,volume:int,price:double>>, amount double, timestamp timestamp")
    clean, conflicts = O.dedup_orders(df)
    assert sorted(r[0] for r in clean.collect()) == ["o1"]
    assert sorted(r[0] for r in conflicts.collect()) == ["o2", "o2", "o3", "o3", "o4", "o4"]


@pytest.mark.parametrize("limit", [4_000_000, 0])
def test_orders_that_occur_once_stay_in_place(spark, monkeypatch, limit):
    from orderpulse.operators import orders as O

    monkeypatch.setattr(O, "BROADCAST_IDS", limit)
    t = dt.datetime(2026, 1, 1)
    # Made-up rows: o7 is repeated, o8 contradicts itself, the others occur once.
    rows = [(f"o{i}", "c", [("p", i, 2.0)], 2.0, t) for i in (1, 2, 3, 7, 7, 8, 8)] + [("o8", "d", None, 2.0, t)]
    clean, conflicts = O.dedup_orders(spark.createDataFrame(rows, schemas.ORDER))
    assert sorted((r[0], r[2][0][1]) for r in clean.collect()) == [("o1", 1), ("o2", 2), ("o3", 3), ("o7", 7)]
    assert [r[0] for r in conflicts.collect()] == ["o8"] * 3
    if limit:
        assert re.search(r"BroadcastHashJoin \[xxhash64\(order_id.*LeftAnti", clean._jdf.queryExecution().sparkPlan().toString())


@pytest.mark.parametrize("limit", [4_000_000, 0])
def test_repeated_orders_are_not_sorted_with_their_lines(spark, monkeypatch, limit):
    from orderpulse.operators import orders as O

    monkeypatch.setattr(O, "BROADCAST_IDS", limit)
    t = dt.datetime(2026, 1, 1)
    # Made-up rows: every order is delivered three times; o0 contradicts itself.
    rows = [(f"o{i}", "c", [("p", i or n, 2.0)], 2.0, t) for i in range(20) for n in range(3)]
    clean, conflicts = O.dedup_orders(spark.createDataFrame(rows, schemas.ORDER))
    assert sorted((r[0], r[2][0][1]) for r in clean.collect()) == sorted((f"o{i}", i) for i in range(1, 20))
    assert sorted((r[0], r[2][0][1]) for r in conflicts.collect()) == [("o0", 0), ("o0", 1), ("o0", 2)]
    for df in (clean, conflicts):
        assert not re.search(r"Aggregate.*order_lines", df._jdf.queryExecution().optimizedPlan().toString())
        assert "SortMergeJoin" not in df._jdf.queryExecution().sparkPlan().toString()
