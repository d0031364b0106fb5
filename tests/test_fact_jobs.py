"""Fact-table jobs against their reference SQL on the stored tables."""

import pytest

from orderpulse.plans import fact_jobs as J
from tests.support import compare_with_sql

CASES = [
    (J.backfill_order_history, J.BACKFILL_ORDER_HISTORY_SQL, False),
    (J.enrich_order_stream, J.ENRICH_ORDER_STREAM_SQL, False),
    (J.unmatched_orders, J.UNMATCHED_ORDERS_SQL, False),
    (J.top_industry_movers, J.TOP_INDUSTRY_MOVERS_SQL, True),
    (J.industry_window_averages, J.INDUSTRY_WINDOW_AVERAGES_SQL, False),
    (J.industry_daily_rollup, J.INDUSTRY_DAILY_ROLLUP_SQL, False),
    (J.industry_hourly_volume, J.INDUSTRY_HOURLY_VOLUME_SQL, False),
    (J.industry_daily_change, J.INDUSTRY_DAILY_CHANGE_SQL, False),
    (J.top_movers_daily_backtest, J.TOP_MOVERS_DAILY_BACKTEST_SQL, False),
    (J.sliding_24h_industry_avg, J.SLIDING_24H_INDUSTRY_AVG_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, job, sql, ordered):
    compare_with_sql(job(spark, base), base, sql, ordered=ordered)
