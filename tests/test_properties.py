"""Property tests on generated small inputs (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse import schemas
from orderpulse.functions.orders import serialize_order
from orderpulse.operators import customers as C
from tests.support import assert_same_rows, spark_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(alphabet="AaBb ;é,\"", max_size=6))
stamp = st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2027, 1, 1))
line = st.tuples(text, st.one_of(st.none(), st.integers(0, 100)), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)))
order = st.tuples(
    st.text(alphabet="abc123-", min_size=1, max_size=8),
    text,
    st.one_of(st.none(), st.lists(line, max_size=4)),
    st.one_of(st.none(), st.floats(-1e9, 1e9, allow_nan=False)),
    st.one_of(st.none(), stamp),
)


@SETTINGS
@given(rows=st.lists(order, min_size=1, max_size=6))
def test_serialize_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, schemas.ORDER)
    back = df.select(F.from_json(serialize_order(), schemas.ORDER).alias("o")).select("o.*")
    assert_same_rows(spark_rows(back), spark_rows(df))


delivery = st.tuples(
    st.sampled_from(["0000000001", "0000000002", " 0000000003", "4", None]),
    text,
    text,
    st.sampled_from([dt.datetime(2025, 1, d, h) for d in (1, 2, 3) for h in (6, 18)]),
)


@SETTINGS
@given(rows=st.lists(delivery, min_size=1, max_size=10))
def test_upserts_and_version_merges_agree_with_one_pass(spark, rows):
    df = spark.createDataFrame(rows, "customer_id string, company_name string, specialized_industries string, delivered_at timestamp")
    table = df.limit(0)
    versions = spark.createDataFrame(
        [], "customer_id string, company_name string, specialized_industries string, valid_from timestamp, valid_to timestamp"
    )
    for t in sorted({r[3] for r in rows}):
        delivery_rows = df.where(F.col("delivered_at") == F.lit(t))
        table = C.upsert_delivery(table, delivery_rows)
        versions = C.merge_delivery(versions, delivery_rows).checkpoint(eager=True)
    assert_same_rows(spark_rows(table), spark_rows(C.current_customers(df)))
    assert_same_rows(spark_rows(versions), spark_rows(C.customer_versions(df)))
