"""Product and line jobs against their reference SQL; basket analysis
against a brute-force count."""

import itertools
from collections import Counter

import pytest

from orderpulse.operators import products as P
from orderpulse.plans import product_jobs as J
from tests.support import assert_same_rows, compare_with_sql, spark_rows

CASES = [
    (J.load_products, J.LOAD_PRODUCTS_SQL),
    (J.unusable_product_prices, J.UNUSABLE_PRODUCT_PRICES_SQL),
    (J.line_price_deviation, J.LINE_PRICE_DEVIATION_SQL),
    (J.unknown_product_lines, J.UNKNOWN_PRODUCT_LINES_SQL),
    (J.product_daily_demand, J.PRODUCT_DAILY_DEMAND_SQL),
    (J.product_sales_by_industry, J.PRODUCT_SALES_BY_INDUSTRY_SQL),
    (J.top_products_per_industry, J.TOP_PRODUCTS_PER_INDUSTRY_SQL),
    (J.approx_top_products, J.APPROX_TOP_PRODUCTS_SQL),
    (J.product_pair_cooccurrence, J.PRODUCT_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, job, sql):
    compare_with_sql(job(spark, base), base, sql)


def _brute_force_sets(baskets, min_support):
    m = len(baskets)
    counts = Counter()
    for items in baskets:
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return sorted((tuple(k), len(k), v) for k, v in counts.items() if v >= min_support * m)


def test_frequent_sets_match_brute_force(spark):
    # Made-up baskets: repeats within an order, NULL products, an empty order.
    orders = [
        ("o1", ["a", "b", "c", "a"]),
        ("o2", ["a", "b", None]),
        ("o3", ["a", "c"]),
        ("o4", ["b", "c", "d"]),
        ("o5", []),
        ("o6", ["a", "b", "c", "d"]),
    ]
    df = spark.createDataFrame(
        [(o, [(p, 1, 1.0) for p in items]) for o, items in orders],
        "order_id string, order_lines array<struct<product_id:string,volume:int,price:double>>",
    )
    sets = P.order_product_sets(df)
    baskets = [{p for p in items if p is not None} for _, items in orders]
    baskets = [b for b in baskets if b]
    for support in (0.2, 0.5):
        got = sorted((tuple(r[0]), r[1], r[2]) for r in spark_rows(P.frequent_itemsets(sets, support)))
        assert got == _brute_force_sets(baskets, support)
        pairs = spark_rows(P.pair_cooccurrence(sets, support))
        expected = [(k[0], k[1], v) for k, n, v in _brute_force_sets(baskets, support) if n == 2]
        assert_same_rows(pairs, expected)


def test_many_products_and_pairs_are_counted_in_parts(spark, monkeypatch):
    # Made-up sets; with no room for an array, pairs are added up by the shuffle.
    monkeypatch.setattr(P, "COUNTED_PAIRS", 0)
    sets = spark.createDataFrame([(str(i), ["b", "a", "é"][: 1 + i % 3]) for i in range(150)], "order_id string, items array<string>")
    assert sorted(spark_rows(P.pair_cooccurrence(sets, 0.1))) == [("a", "b", 100), ("a", "é", 50), ("b", "é", 50)]
    assert len(spark_rows(P.frequent_itemsets(sets, 0.1))) == 7


def test_lines_are_added_up_by_industry_in_both_joins(spark, monkeypatch):
    # Made-up lines of customers with several, repeated and no industries.
    lines = spark.createDataFrame([("1", "p", 2, 3.0), ("1", "p", None, None), ("2", "p", 1, 1.0), (None, "p", 1, 1.0), ("3", None, 1, 1.0)], "customer_id string, product_id string, volume int, line_amount double")
    bridge = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "A"), ("2", "B")], "customer_id string, industry string")
    for limit in (0, 100):
        monkeypatch.setattr(P, "BROADCAST_ROWS", limit)
        sales = P.sales_by_industry(lines, bridge)
        assert sorted(spark_rows(sales)) == [("A", "p", 5, 5, 7.0), ("B", "p", 1, 1, 1.0)]
        assert "keys=[customer_id" not in sales._jdf.queryExecution().sparkPlan().toString()
