"""Exploratory jobs: shapes, determinism and held-out accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from orderpulse.operators import customers as C
from orderpulse.operators import insights as I
from orderpulse.plans import insight_jobs as J
from orderpulse.sources import tables


def test_segments_cover_customers_once(spark, base):
    seg = J.customer_segments(spark, base, k=3)
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2}


def test_forecast_band_contains_point(spark, base):
    rows = J.forecast_industry_daily_avg(spark, base, as_of=dt.date(2026, 1, 1), horizon=3).collect()
    assert rows
    for r in rows:
        assert r.lower <= r.forecast_avg <= r.upper
        assert dt.date(2026, 1, 1) <= r.forecast_date <= dt.date(2026, 1, 3)


def test_forecast_uses_all_days_before_it(spark, base):
    rows = J.forecast_industry_daily_avg(spark, base, as_of=dt.date(2026, 1, 1), horizon=1).collect()
    assert max(r.days_used for r in rows) == 92


def test_industry_suggestions_recover_a_planted_signal_on_held_out_customers(spark):
    # Made-up purchases: customers of each industry mostly buy that
    # industry's products, with some noise products everyone buys.
    import random

    rnd = random.Random(5)
    industries = ["Food", "Polymer", "Cleaning"]
    rows, labels = [], []
    for c in range(90):
        ind = industries[c % 3]
        cid = f"c{c:03d}"
        labels.append((cid, ind))
        for _ in range(30):
            if rnd.random() < 0.7:
                rows.append((cid, f"{ind}-p{rnd.randrange(5)}", 10.0))
            else:
                rows.append((cid, f"noise-{rnd.randrange(20)}", 10.0))
    products = spark.createDataFrame(rows, "customer_id string, product_id string, value double").groupBy(
        "customer_id", "product_id"
    ).agg(F.sum("value").alias("value"))
    bridge = spark.createDataFrame(labels, "customer_id string, industry string")
    held_out = bridge.where(F.substring("customer_id", 4, 1).isin("0", "5")).select("customer_id")
    train = bridge.join(held_out, "customer_id", "left_anti")
    top = I.suggest_industries(products, I.industry_affinity(products, train), held_out, k=1)
    hits = top.join(bridge, ["customer_id", "industry"], "left_semi").count()
    assert top.count() == held_out.count()
    assert hits / top.count() > 0.9


def test_industry_suggestions_on_stored_tables(spark, base):
    rows = J.infer_customer_industries(spark, base).collect()
    current = C.current_customers(tables.customer_batches(spark, base))
    unlabeled = {
        r[0] for r in current.where(F.col("specialized_industries").isNull() | (F.col("specialized_industries") == "")).collect()
    }
    assert {r.customer_id for r in rows} <= unlabeled
    assert all(1 <= r.rank <= 3 for r in rows)


def test_anomaly_scores_are_robust_z(spark, base):
    rows = J.order_amount_anomalies(spark, base).where("score IS NOT NULL").limit(50).collect()
    for r in rows:
        assert abs(r.score - abs(r.amount - r.median) / (1.4826 * r.mad)) < 1e-9
        assert r.is_anomaly == (r.score > 3.5)


def test_held_out_customers_get_the_right_industry_mostly(spark, base):
    rows = J.industry_inference_accuracy(spark, base).collect()
    assert rows and all(r.customer_no % 5 == 0 and r.suggested for r in rows)
    assert sum(r.correct for r in rows) >= 0.8 * len(rows)


def test_customers_without_purchases_get_the_most_common_industry(spark):
    learned = spark.createDataFrame([(["Food"], ["a"]), (["Food"], ["a", None]), (["Polymer"], ["b"])], "industries array<string>, product_ids array<string>")
    asked = spark.createDataFrame([(1, None), (2, []), (3, ["b", "b"])], "customer_no bigint, product_ids array<string>")
    gains, model = I.industry_weights(learned)
    assert {r.customer_no: r.suggested for r in I.most_likely_industry(asked, gains, model).collect()} == {1: "Food", 2: "Food", 3: "Polymer"}


def test_suggestions_read_stored_purchases(spark, base):
    plan = J.infer_customer_industries(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "order_lines" not in plan
