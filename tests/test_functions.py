"""Column functions and file sources on small hand-made inputs."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from orderpulse import schemas
from orderpulse.functions.customers import canonical_customer_id, split_industries
from orderpulse.functions.orders import event_time, order_amount, parse_order, serialize_order
from orderpulse.operators.products import parse_price
from orderpulse.sources.files import read_csv_inferred, read_csv_text, read_orders_jsonl, write_orders_jsonl


def test_event_time_forms(spark):
    texts = [
        ("2026-01-03T10:11:12.123456", dt.datetime(2026, 1, 3, 10, 11, 12, 123456)),
        ("2026-01-03T10:11:12+00:00", dt.datetime(2026, 1, 3, 10, 11, 12)),
        ("2026-01-03T10:11:12+01:00", dt.datetime(2026, 1, 3, 9, 11, 12)),
        ("2026-01-03T10:11:12Z", dt.datetime(2026, 1, 3, 10, 11, 12)),
        ("03/01/2026 10:11", None),
        ("1700000000", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [e for _, e in texts]


def test_event_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2026-01-03T10:11:12",)], "t string")
    utc = df.select(F.unix_micros(event_time("t"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = df.select(F.unix_micros(event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other


def test_parse_keeps_fields_of_partly_bad_payloads(spark):
    # Made-up payloads: quoted numbers, a missing field, non-JSON text.
    payloads = [
        '{"order_id": "a", "customer_id": "c", "amount": "12.5", "timestamp": "2026-01-01T00:00:00"}',
        '{"order_id": "b", "amount": 3, "currency": "EUR"}',
        "heartbeat",
        "",
        "[1, 2]",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    rows = df.select(parse_order(F.col("v")).alias("o")).select("o.order_id", "o.customer_id", "o.amount", "o.timestamp").collect()
    assert tuple(rows[0]) == ("a", "c", None, dt.datetime(2026, 1, 1))
    assert tuple(rows[1]) == ("b", None, 3.0, None)
    assert all(tuple(r) == (None, None, None, None) for r in rows[2:])


def test_split_keeps_items_as_delivered(spark):
    df = spark.createDataFrame([("A;",), ("A;A",), ("A; B",)], "s string")
    assert [r[0] for r in df.select(split_industries("s")).collect()] == [["A", ""], ["A", "A"], ["A", " B"]]


def test_canonical_ids(spark):
    ids = [(" 0000001234", "0000001234"), ("1234", "0000001234"), ("12a4", None), ("", None), ("00000012345", None)]
    df = spark.createDataFrame([(i,) for i, _ in ids], "customer_id string")
    assert [r[0] for r in df.select(canonical_customer_id()).collect()] == [c for _, c in ids]


def test_prices(spark):
    texts = [(" 12.40 ", 12.4), ("12,40", None), ("N/A", None), ("", None), (None, None), ("3.1415", 3.1415), ("-2", -2.0)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "p string")
    assert [r[0] for r in df.select(parse_price(F.col("p"))).collect()] == [p for _, p in texts]


def test_order_amount_folds_left_to_right(spark):
    rows = [
        ([("p", 3, 0.1), ("q", 7, 0.2)], 3 * 0.1 + 7 * 0.2),
        ([], 0.0),
        (None, None),
        ([("p", None, 1.0)], None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows], "l array<struct<product_id:string,volume:int,price:double>>")
    assert [r[0] for r in df.select(order_amount("l")).collect()] == [a for _, a in rows]


def test_jsonl_round_trip_is_exact(spark, tmp_dir):
    rows = [
        ("o1", "c1", [("p", 1, 0.1 + 0.2)], 0.30000000000000004, dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
        ("o2", None, [], None, None),
        ("o3", "c3", None, 1e-300, dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
        ("o3", "c3", None, 1e-300, dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER)
    path = os.path.join(tmp_dir, "orders")
    write_orders_jsonl(df, path)
    write_orders_jsonl(df, path)
    assert sorted(map(str, read_orders_jsonl(spark, path).collect())) == sorted(map(str, df.collect()))
    line = spark.read.text(path).first()[0]
    assert "+00:00" in line or '"timestamp":null' in line


def test_serialized_order_parses_back(spark):
    rows = [("o1", "c1", [("p", 2, 1.25)], 2.5, dt.datetime(2026, 1, 2, 3, 4, 5, 6))]
    df = spark.createDataFrame(rows, schemas.ORDER)
    back = df.select(F.from_json(serialize_order(), schemas.ORDER).alias("o")).select("o.*")
    assert back.collect() == df.collect()


def test_csv_reads_bind_by_header_name(spark, tmp_dir):
    path = os.path.join(tmp_dir, "customers.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up delivery with columns out of order, a quoted comma and leading zeros.
        f.write('specialized_industries,customer_id,company_name\n')
        f.write('Food;Polymer,0000001234,"Acme, Inc."\n')
        f.write(',0000000007,Beta\n')
    typed = read_csv_text(spark, path, ["customer_id", "company_name", "specialized_industries"]).collect()
    assert [tuple(r) for r in typed] == [("0000001234", "Acme, Inc.", "Food;Polymer"), ("0000000007", "Beta", None)]
    inferred = read_csv_inferred(spark, path).select("customer_id").collect()
    assert [r[0] for r in inferred] == [1234, 7]


def test_command_line_runs_a_job(spark, tmp_dir):
    from orderpulse.__main__ import main

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tmp_dir, "movers")
    main(["plans.fact_jobs.top_industry_movers", base, out])
    assert spark.read.parquet(out).columns == ["industry", "difference"]
