"""Stored-table jobs against reference SQL, plus their laws."""

import datetime as dt
import time

import pytest

from orderpulse.plans import fact_jobs, table_jobs as J
from orderpulse.sources import catalog
from tests.support import assert_same_rows, compare_with_sql, spark_rows

CASES = [
    (J.upsert_daily_baseline, J.UPSERT_DAILY_BASELINE_SQL, False),
    (J.movers_from_baseline, J.MOVERS_FROM_BASELINE_SQL, True),
    (J.restate_late_orders, J.RESTATE_LATE_ORDERS_SQL, False),
    (J.register_order_table, J.REGISTER_ORDER_TABLE_SQL, False),
    (J.compact_fact_partitions, J.COMPACT_FACT_PARTITIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, job, sql, ordered):
    compare_with_sql(job(spark, base), base, sql, ordered=ordered)


def test_baseline_movers_equal_movers_at_end_of_day(spark, base):
    as_of = dt.datetime(2026, 1, 3, 23, 59, 59, 999999)
    got = spark_rows(J.movers_from_baseline(spark, base, as_of=as_of))
    expected = spark_rows(fact_jobs.top_industry_movers(spark, base, as_of=as_of))
    assert_same_rows(got, expected, ordered=True)


def test_registered_table_prunes_dates(spark, base):
    df = J.register_order_table(spark, base, name="order_industry_pruning")
    plan = df.where("date = DATE '2026-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-01-02" in plan


def test_compaction_rewrites_listed_dates_only_and_keeps_rows(spark, base):
    import datetime as dt

    from orderpulse.plans.facts import fact_store, read_facts
    from orderpulse.session import new_work_dir
    from orderpulse.sources import catalog

    store = fact_store(spark, base)
    name = "order_industry_compaction_check"
    before = spark_rows(catalog.register_fact_table(spark, name, store.history, store.stream))
    first = [dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    catalog.compact_partitions(spark, name, first, new_work_dir(spark, "compact-test"), files_per_date=1)
    catalog.compact_partitions(spark, name, [dt.date(2026, 1, 1), dt.date(2026, 1, 2)], new_work_dir(spark, "compact-test"))
    after_df = spark.table(name)
    assert_same_rows(spark_rows(after_df), before)
    assert_same_rows(spark_rows(after_df), spark_rows(read_facts(spark, store)))
    from pyspark.sql import functions as F

    def files_of(day):
        rows = spark.table(name).where(F.col("date") == F.lit(day)).select(F.input_file_name()).distinct().collect()
        return [r[0] for r in rows]

    compacted = files_of(dt.date(2026, 1, 1))
    assert len(compacted) == 1 and "compact-test" in compacted[0]
    assert all("compact-test" not in f for f in files_of(dt.date(2025, 12, 20)))


def test_a_table_for_every_data_set_in_any_format(spark, base, tmp_dir):
    first, again, other = ([tuple(r) for r in J.create_dataset_tables(spark, base, format, location=f"{tmp_dir}/{folder}").orderBy("table_name", "column_name").collect()] for format, folder in (("parquet", "a"), ("parquet", "a"), ("orc", "b")))
    assert first == again == other
    rows = {name: count for name, _, count, _ in first}
    assert set(rows) == {"customers", "products", "industries", "order_history", "orders"}
    assert rows["industries"] == 10 and rows["orders"] == fact_jobs.facts(spark, base).count()
    assert spark.sql("SHOW PARTITIONS default.orders").count() > 50
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        J.create_dataset_tables(spark, base, "no_such_format", location=f"{tmp_dir}/c")
    assert spark.table("default.industries").count() == 10


def test_late_rows_of_compacted_dates_show_after_a_refresh(spark, tmp_dir):
    day = dt.date(2026, 1, 2)
    def add(order_id):
        row = (order_id, "c", dt.datetime(2026, 1, 2, 5), 1.0, "Food", day)
        df = spark.createDataFrame([row], "order_id string, customer_id string, timestamp timestamp, amount double, industry string, date date")
        df.coalesce(1).write.mode("append").partitionBy("date").parquet(f"{tmp_dir}/facts")
    add("a")
    add("b")
    catalog.register_fact_table(spark, "late_rows", f"{tmp_dir}/facts")
    catalog.compact_partitions(spark, "late_rows", [day], f"{tmp_dir}/compacted")
    time.sleep(0.1)
    add("late")
    catalog.refresh_fact_table(spark, "late_rows")
    assert sorted(r.order_id for r in spark.table("late_rows").collect()) == ["a", "b", "late"]
