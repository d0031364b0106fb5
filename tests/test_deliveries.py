"""Delivered CSV files against Python's own CSV reader, and odd made-up files."""

import csv
import datetime as dt
import io
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from orderpulse.operators.deliveries import csv_rows
from orderpulse.plans.delivery_jobs import load_csv_deliveries
from orderpulse.schemas import TOPIC_RECORD
from orderpulse.sources.files import read_csv_text, read_customer_deliveries
from orderpulse.streaming.enrich import start_file_enrichment


def _price(text):
    text = (text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def _expected(base):
    for file in pq.read_table(f"{base}/delivery_files.parquet").to_pylist():
        rows = csv.DictReader(io.StringIO((file["content"] or b"").decode("utf-8-sig"), newline=""))
        customers = file["dataset"] == "customers"
        names = ("customer_id", "company_name", "specialized_industries") if customers else ("product_id", "product_name", "price")
        for key, name, last in {tuple(row.get(n) or None for n in names) for row in rows}:
            typed = (tuple(last.split(";")) if last else None, None) if customers else (None, _price(last))
            yield (file["file_no"], file["dataset"], key, name, *typed)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_typed_rows_of_all_files(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = [(*r[:4], tuple(r[4]) if r[4] is not None else None, r[5]) for r in load_csv_deliveries(spark, base).collect()]
    assert sorted(found, key=repr) == sorted(_expected(base), key=repr)


def test_odd_files(spark):
    # Made-up files: a byte-order mark, quoted breaks and quotes, short, empty and repeated rows.
    files = [
        (1, b'\xef\xbb\xbfb,x,a\r\n"1,\r\n2",,"say ""so"""\r\n\r\n 3 \r\n" 3 "\r\n"",x,\r\n'),
        (2, b"a\nlast"), (3, b"a,b\n"), (4, b""), (5, None),
        (6, b"a,b\n" + b'"' + b"long,\n" * 50_000 + b'",1'),
    ]
    rows = csv_rows(spark.createDataFrame(files, "file_no bigint, content binary"), ["a", "b"]).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(1, 'say "so"', "1,\r\n2"), (1, None, " 3 "), (1, None, None), (2, "last", None), (6, "long,\n" * 50_000, "1")], key=repr
    )


def test_rows_of_a_long_file_travel_without_the_file(spark):
    # A made-up file of several blocks, with blank lines and breaks in quoted fields.
    content = "\r\n\r\na,b\r\n" + "".join(f'{i},"x\r\n{i}"\r\n' + "\r\n" * (i % 3 == 0) for i in range(3_500))
    rows = csv_rows(spark.createDataFrame([(1, content.encode())], "file_no bigint, content binary"), ["a", "b"])
    assert sorted(map(tuple, rows.collect())) == sorted((1, str(i), f"x\r\n{i}") for i in range(3_500))
    kept = re.findall(r"Generate \w+\(.*\), \[([^\[\]]*)\], (?:true|false), \[", rows._jdf.queryExecution().sparkPlan().toString())
    assert kept and all(re.sub(r"#\d+L?", "", columns) == "file_no, header" for columns in kept)


def test_csv_folder_of_customer_deliveries(spark, tmp_dir):
    # Made-up delivery without a delivery time.
    with open(os.path.join(tmp_dir, "one.csv"), "w", encoding="utf-8") as f:
        f.write("company_name,customer_id,specialized_industries\nAcme,0000000007,Food;Polymer\n")
    row = read_customer_deliveries(spark, tmp_dir).first()
    assert tuple(row)[:3] == ("0000000007", "Acme", "Food;Polymer") and row["delivered_at"] is not None


def test_columns_bind_by_the_header_of_each_file(spark, tmp_dir):
    # Made-up files with reordered, missing, repeated and further columns, quoted headers and a byte-order mark.
    files = {
        "a [1].csv": "customer_id,company_name,specialized_industries\n01,A,Food\n02,,\n",
        "b b.csv": "﻿\"company_name\",remarks,\"customer_id\"\r\n\"B, \"\"b\"\"\r\nb\",x,03\r\n",
        "delivered_at=2025-10-01 06%3A00%3A00/c.csv": "specialized_industries,customer_id,customer_id\nPolymer,04,05",
        "empty.csv": "",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(tmp_dir, "in", name)), exist_ok=True)
        with open(os.path.join(tmp_dir, "in", name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    rows = read_customer_deliveries(spark, os.path.join(tmp_dir, "in"), line_breaks=True).collect()
    assert sorted(map(str, (r[:3] for r in rows))) == sorted(map(str, [("01", "A", "Food"), ("02", None, None), ("03", 'B, "b"\nb', None), ("04", None, "Polymer")]))
    times = {r.customer_id: r.delivered_at for r in rows}
    assert times["04"] == dt.datetime(2025, 10, 1, 6) and times["01"] > dt.datetime(2026, 1, 1)
    plain = read_csv_text(spark, os.path.join(tmp_dir, "in", r"a \[1\].csv"), ["company_name", "missing"])
    assert [tuple(r) for r in plain.collect()] == [("A", None), (None, None)]


def test_customer_files_that_arrive_while_orders_stream(spark, tmp_dir):
    """Made-up orders of one customer, whose industries arrive in files with different headers."""
    topic, files, out, bad, check = (os.path.join(tmp_dir, d) for d in ("topic", "files", "facts", "unmatched", "check"))

    def order(offset, at):
        value = json.dumps({"order_id": f"o{offset}", "customer_id": "007", "order_lines": [], "amount": 1.0, "timestamp": at.isoformat()}).encode()
        spark.createDataFrame([(None, value, "orders", 0, offset, at, 0)], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)

    def deliver(at, text):
        os.makedirs(f"{files}/delivered_at={at:%Y-%m-%d %H}%3A00%3A00")
        with open(f"{files}/delivered_at={at:%Y-%m-%d %H}%3A00%3A00/customers.csv", "w", encoding="utf-8") as f:
            f.write(text)

    def run():
        records = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(topic)
        query = start_file_enrichment(records, files, out, bad, check)
        query.awaitTermination()
        return sorted((r.order_id, r.industry) for r in spark.read.parquet(out).collect()), sorted(r.order_id for r in spark.read.parquet(bad).collect())

    day = dt.datetime(2026, 1, 2)
    deliver(day, "customer_id,company_name,specialized_industries\n007,A,Food\n")
    order(0, day - dt.timedelta(hours=1))
    order(1, day + dt.timedelta(hours=1))
    assert run() == ([("o1", "Food")], ["o0"])
    deliver(day + dt.timedelta(hours=12), "specialized_industries,remarks,customer_id\nPolymer;Food,,007\n")
    order(2, day + dt.timedelta(hours=11))
    order(3, day + dt.timedelta(hours=13))
    later = ([("o1", "Food"), ("o2", "Food"), ("o3", "Food"), ("o3", "Polymer")], ["o0"])
    assert run() == later
    assert run() == later
    stored = spark.read.parquet(f"{check}/customers/rows")
    assert stored.count() == 2 and spark.read.parquet(f"{check}/customers/files").count() == 2
