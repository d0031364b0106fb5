"""Each building block of the enrichment and ranking against reference SQL."""

import pytest

from orderpulse.plans import fact_jobs, operator_jobs as J


def test_serialized_history_parses_back(spark, base):
    from pyspark.sql import functions as F

    from orderpulse import schemas
    from orderpulse.sources import tables

    back = J.serialize_order_json(spark, base).select(F.from_json("json", schemas.ORDER).alias("o")).select("o.*")
    history = tables.order_history(spark, base)
    assert back.exceptAll(history).count() == 0 and history.exceptAll(back).count() == 0


def test_generated_lines_are_in_range(spark, base):
    from pyspark.sql import functions as F

    lines = J.generate_order_lines(spark, base)
    stats = lines.agg(
        F.min("line_no"), F.max("line_no"), F.min("volume"), F.max("volume"), F.count(F.when(F.col("price").isNull(), 1))
    ).first()
    assert stats[0] == 1 and stats[1] <= 100 and stats[2] >= 0 and stats[3] <= 100 and stats[4] == 0
    per_order = lines.groupBy("order_id").agg(F.max("line_no").alias("n"), F.count(F.lit(1)).alias("c"))
    assert per_order.where(F.col("n") != F.col("c")).count() == 0


def test_single_scan_ranking_equals_two_scan_join(spark, base):
    from tests.support import spark_rows

    from orderpulse.plans import fact_jobs

    two_scan = sorted(spark_rows(J.abs_difference(spark, base)), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:3]
    assert spark_rows(fact_jobs.top_industry_movers(spark, base)) == two_scan
