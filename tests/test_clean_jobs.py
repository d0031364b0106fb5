"""Cleaned orders, the customers behind movers, and outdated live rows."""

import datetime as dt
import os

import pytest

from orderpulse.operators import clean, movers
from orderpulse.plans import clean_jobs as J
from tests.support import compare_with_sql

CASES = [
    (J.clean_order_industries, J.CLEAN_ORDER_INDUSTRIES_SQL),
    (J.explain_industry_movers, J.EXPLAIN_INDUSTRY_MOVERS_SQL),
    (J.outdated_fact_rows, J.OUTDATED_FACT_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare_with_sql(job(spark, base), base, sql)


def test_orders_that_disagree_are_set_aside(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        ("same", " 12", 5.0, at), ("same", "0000000012", 5.0, at),
        ("amount", "1", 5.0, at), ("amount", "1", None, at),
        ("id", "1", 5.0, at), ("id", "x", 5.0, at),
        ("empty", None, None, None), ("empty", "x", None, None), (None, "1", 1.0, at),
    ]
    orders = clean.orders_once(clean.repaired_orders(spark.createDataFrame(rows, "order_id string, customer_id string, amount double, timestamp timestamp")))
    assert {r.order_id: (r.customer_id, r.conflict) for r in orders.collect() if not r.conflict} == {"same": ("0000000012", False), "empty": (None, False)}
    assert {r.order_id for r in orders.collect() if r.conflict} == {"amount", "id"}


def test_contributions_add_up_to_the_difference(spark, base):
    table = J.clean_order_industries(spark, base)
    as_of = dt.datetime(2026, 1, 7)
    differences = {r.industry: r.difference for r in movers.top_industry_movers(table, as_of).collect()}
    sums: dict[str, float] = {}
    for r in movers.mover_contributions(table, as_of).collect():
        sums[r.industry] = sums.get(r.industry, 0.0) + r.contribution
    assert {k: round(abs(v), 6) for k, v in sums.items()} == {k: round(v, 6) for k, v in differences.items()}
