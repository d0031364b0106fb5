"""Sums and rankings that are the same in any order of addition, on made-up amounts."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderpulse.functions.sums import digits, exact_mean, exact_sum, sum_digits, total
from orderpulse.operators.baseline import baseline_rows, daily_sums, movers_vs_baseline, read_baseline, update_baseline
from orderpulse.operators.movers import hourly_sums, industry_window_averages, merge_hourly_sums, movers_backtest, top_industry_movers, window_averages_from_hours


def test_sums_are_exact_and_can_be_added_up_again(spark):
    rng = random.Random(3)
    amounts = [rng.choice([-1, 1]) * rng.random() * 10 ** rng.randrange(9) for _ in range(3000)] + [None, 0.1, -0.1, 2.0**47, -(2.0**47), 1e-9]
    df = spark.createDataFrame([(i % 7, a) for i, a in enumerate(amounts)], "part int, amount double")
    expected = float(sum(Fraction(a) for a in amounts if a is not None))
    found = df.agg(exact_sum("amount"), exact_mean("amount")).first()
    assert math.isclose(found[0], expected, rel_tol=1e-14) and math.isclose(found[1], expected / (len(amounts) - 1), rel_tol=1e-14)
    parts = df.groupBy("part").agg(sum_digits(digits(F.col("amount"))).alias("sums"))
    assert parts.agg(total(sum_digits(F.col("sums")))).first()[0] == found[0]


def test_sums_of_odd_amounts(spark):
    sum_of = lambda *amounts: spark.createDataFrame([(a,) for a in amounts], "amount double").agg(exact_sum("amount"), exact_mean("amount")).first()
    assert tuple(sum_of()) == tuple(sum_of(None, None)) == (None, None)
    assert tuple(sum_of(1e300, 1.5, None)) == (1e300, 5e299)
    assert sum_of(float("inf"), 1.0)[0] == math.inf and math.isnan(sum_of(float("nan"), 1.0)[0])


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_industries_with_the_same_orders_rank_by_name(spark, partitions):
    rng = random.Random(partitions)
    start = dt.datetime(2025, 11, 1)
    orders = [(f"o{i}", "c", start + dt.timedelta(minutes=37 * i), 90_000 * rng.random()) for i in range(1500)]
    rows = [(*o[:3], o[2].date(), o[3], industry) for industry in ("b", " a", "c ", "a") for o in rng.sample(orders, len(orders))]
    rng.shuffle(rows)
    facts = spark.createDataFrame(rows, "order_id string, customer_id string, timestamp timestamp, date date, amount double, industry string").repartition(partitions)
    last = dt.datetime(2025, 12, 5)
    names = [" a", "a", "b"]
    assert [r.industry for r in top_industry_movers(facts, last).collect()] == names
    days = movers_backtest(facts, dt.date(2025, 11, 3), last.date()).orderBy("as_of", "rank").collect()
    assert len(days) == 33 * 3 and all([r.industry for r in days[i : i + 3]] == names for i in range(0, len(days), 3))
    assert [r.industry for r in movers_vs_baseline(facts, baseline_rows(daily_sums(facts), last.date(), last.date()), last).collect()] == names


@pytest.mark.parametrize("last", ["2025-12-05T00:00:00", "2025-12-05T10:00:00", "2025-12-05T10:37:00", "2025-12-05T23:59:59.999999"])
@pytest.mark.parametrize("days,hours", [(30, 24), (2, 72), (0, 1)])
def test_windows_from_hourly_sums_equal_those_from_all_rows(spark, last, days, hours):
    rng = random.Random(1)
    moments = [dt.datetime(2025, 11, 1) + dt.timedelta(minutes=rng.randrange(36 * 1440)) for _ in range(3000)]
    last = dt.datetime.fromisoformat(last)
    moments += [last, last - dt.timedelta(hours=hours), last + dt.timedelta(microseconds=1), last - dt.timedelta(hours=hours, microseconds=1)]
    rows = [("o", "c", t, t.date(), None if rng.random() < 0.05 else 1000 * rng.random(), rng.choice("abc")) for t in moments] + [("o", "c", None, None, 1.0, "a")]
    facts = spark.createDataFrame(rows, "order_id string, customer_id string, timestamp timestamp, date date, amount double, industry string").coalesce(2)
    halves = [facts.where((F.col("timestamp").cast("long") % 2 == half) | (F.lit(half == 1) & F.col("timestamp").isNull())) for half in (0, 1)]
    sums = merge_hourly_sums(hourly_sums(halves[0]).union(hourly_sums(halves[1])))
    found = window_averages_from_hours(sums, facts, last, days, hours).orderBy("industry").collect()
    assert found == industry_window_averages(facts, last, days, hours).orderBy("industry").collect()


def test_baselines_day_by_day_equal_a_full_rebuild(spark, tmp_dir):
    rng = random.Random(5)
    day = lambda n: dt.date(2025, 11, 1) + dt.timedelta(days=n)
    amount = lambda: rng.choice([None, 1000 * rng.random(), 1000 * rng.random(), 1e300])
    # Industry d has one order, which leaves the window again; day 12 has no orders at all.
    rows = [(day(n), rng.choice("abc"), amount()) for n in rng.choices([n for n in range(20) if n != 12], k=300)] + [(day(4), "d", 0.1)]
    facts = spark.createDataFrame(rows, "date date, industry string, amount double").coalesce(2)
    update_baseline(facts, f"{tmp_dir}/full", day(6), day(19), days=3)
    update_baseline(facts.where(F.col("date") <= day(6)), f"{tmp_dir}/daily", day(6), day(6), days=3)
    for n in range(7, 20):
        update_baseline(facts.where(F.col("date") == day(n)), f"{tmp_dir}/daily", day(n), day(n), days=3)
    full = sorted(map(tuple, read_baseline(spark, f"{tmp_dir}/full").collect()))
    assert full == sorted(map(tuple, read_baseline(spark, f"{tmp_dir}/daily").collect()))
    expected = {}
    for run in range(6, 20):
        for date, industry, value in rows:
            if day(run - 3) <= date <= day(run):
                expected.setdefault((day(run), industry), []).extend([] if value is None else [value])
    assert [(r[0], r[1], r[3]) for r in full] == [(*key, len(values)) for key, values in sorted(expected.items())]
    assert all(r[2] is None if not expected[r[:2]] else math.isclose(r[2], math.fsum(expected[r[:2]]), rel_tol=1e-12) for r in full)


def test_a_day_that_lost_its_orders_leaves_the_baselines(spark, tmp_dir):
    first = dt.date(2025, 11, 1)
    facts = spark.createDataFrame([(first, "a", 1.0), (first + dt.timedelta(days=1), "b", 2.0)], "date date, industry string, amount double")
    last = first + dt.timedelta(days=1)
    update_baseline(facts, tmp_dir, first, last, days=1)
    update_baseline(facts.where("industry = 'b'"), tmp_dir, first, last, days=1)
    assert [tuple(r) for r in read_baseline(spark, tmp_dir).where(F.col("as_of_date") == last).collect()] == [(last, "b", 2.0, 1, 2.0)]
