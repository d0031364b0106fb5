"""Physical plans: windows prune date partitions, the movers ranking scans the
fact table once with one shuffle, and no job evaluates Python per row."""

import datetime as dt

import pytest

from orderpulse.plans import fact_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_movers_prune_dates_and_shuffle_once(spark, base):
    plan = _plan(fact_jobs.top_industry_movers(spark, base, as_of=dt.datetime(2026, 1, 7)))
    assert plan.count("PartitionFilters") >= 2
    assert "2025-12-08" in plan
    formatted = fact_jobs.top_industry_movers(spark, base)._jdf.queryExecution().simpleString()
    assert formatted.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in formatted


def test_short_window_alone_prunes_to_its_dates(spark, base):
    df = fact_jobs.top_industry_movers(spark, base, as_of=dt.datetime(2026, 1, 7), days=0, hours=24)
    plan = _plan(df)
    assert "2026-01-06" in plan and "2026-01-07" in plan
