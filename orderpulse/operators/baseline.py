"""Stored daily baselines and restatement of daily totals.

Baselines keep sums and counts, not only means, so windows can be
recombined: a mean of daily means would weight days, not orders. They are made
from stored sums per day, so a new day reads that day's facts and no older ones.
Tables are partitioned by their date column and written with dynamic partition
overwrite, so re-running a date replaces exactly that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.sums import digits, exact_mean, exact_sum, sum_digits, total
from orderpulse.functions.windows import as_instant, hours_cutoff, ts_literal
from orderpulse.session import path_exists
from orderpulse.sources.files import write_partitioned

BASELINE_COLUMNS = ["as_of_date", "industry", "amount_sum", "amount_count", "amount_avg"]
BASELINES, DAILY_SUMS = "baselines", "daily_sums"
DAILY_TOTAL_COLUMNS = ["date", "industry", "fact_rows", "amount_sum", "amount_count"]


def daily_totals(facts: DataFrame) -> DataFrame:
    """Rows, non-NULL amounts and their sum per date and industry."""
    return facts.groupBy("date", "industry").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        exact_sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
    )


def daily_sums(facts: DataFrame) -> DataFrame:
    """Totals per date and industry, with amounts as whole numbers that add up exactly."""
    return facts.groupBy("date", "industry").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("amount").alias("amount_count"), sum_digits(digits(F.col("amount"))).alias("sums")
    )


def baseline_rows(daily: DataFrame, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """Per run date d in [first, last] and industry: totals over the fact rows
    dated d - days .. d, from their :func:`daily_sums`.

    An industry has a row for each date with facts and for the dates after it
    whose windows still hold them; a sliding window then adds up the sums.
    """
    held = daily.where(F.col("date").between(F.lit(first - dt.timedelta(days=days)), F.lit(last)) & (F.col("fact_rows") > 0))
    following = F.lead("date").over(Window.partitionBy("industry").orderBy("date"))
    until = F.least(F.date_sub(following, 1), F.date_add("date", days), F.lit(last))
    dates = held.withColumn("until", until).select("*", F.explode(F.sequence("date", "until")).alias("as_of_date"))
    own = F.col("as_of_date") == F.col("date")
    window = Window.partitionBy("industry").orderBy(F.unix_date("as_of_date")).rangeBetween(-days, 0)
    added = dates.select(
        "as_of_date",
        "industry",
        F.sum(F.when(own, F.col("amount_count"))).over(window).alias("amount_count"),
        F.struct(*(F.sum(F.when(own, F.col("sums")[part])).over(window).alias(part) for part in held.schema["sums"].dataType.names)).alias("sums"),
    )
    return added.where(F.col("as_of_date") >= F.lit(first)).select(
        "as_of_date", "industry", total(F.col("sums")).alias("amount_sum"), "amount_count", F.try_divide(total(F.col("sums")), "amount_count").alias("amount_avg")
    )


def update_baseline(facts: DataFrame, path: str, first: dt.date, last: dt.date, days: int = 30) -> None:
    """Store the baselines of the run dates first .. last, replacing those dates.

    Below ``path`` lie the baselines and the daily sums they are made from.
    Facts are read for the run dates, and for an earlier date in their windows
    only if its sums were never stored. After late orders, run the dates they
    belong to and the ``days`` dates that follow.
    """
    spark = facts.sparkSession
    stored = f"{path}/{DAILY_SUMS}"
    earlier = {first - dt.timedelta(days=n) for n in range(1, days + 1)}
    if path_exists(spark, stored):
        known = spark.read.parquet(stored).select("date").where(F.col("date").isin(earlier)).distinct()
        earlier -= {row.date for row in known.collect()}
    wanted = F.col("date").between(F.lit(first), F.lit(last)) | F.col("date").isin(earlier)
    # A row without an industry and orders says that a date was read, and replaces one that lost all its facts.
    start = first - dt.timedelta(days=days)
    read = spark.range((last - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")).where(wanted)
    sums = daily_sums(facts.where(wanted)).unionByName(read.withColumn("fact_rows", F.lit(0).cast("bigint")), allowMissingColumns=True)
    tasks = spark.sparkContext.defaultParallelism
    write_partitioned(sums, stored, "date", tasks)
    write_partitioned(baseline_rows(spark.read.parquet(stored), first, last, days), f"{path}/{BASELINES}", "as_of_date", tasks)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """The baselines stored below ``path`` by :func:`update_baseline`."""
    return spark.read.parquet(f"{path}/{BASELINES}").select(*BASELINE_COLUMNS)


def movers_vs_baseline(facts: DataFrame, baseline: DataFrame, as_of, hours: int = 24, k: int = 3) -> DataFrame:
    """Rank industries by the gap between their short-window mean and the
    stored baseline mean of as_of's date; no long window is rescanned."""
    inst = as_instant(as_of)
    lo = inst - dt.timedelta(hours=hours)
    short = (
        facts.where((F.col("date") >= F.lit(lo.date())) & (F.col("date") <= F.lit(inst.date())))
        .where((F.col("timestamp") >= hours_cutoff(inst, hours)) & (F.col("timestamp") <= ts_literal(inst)))
        .groupBy("industry")
        .agg(exact_mean("amount").alias("short_avg"))
    )
    long = baseline.where(F.col("as_of_date") == F.lit(inst.date())).select(
        "industry", F.col("amount_avg").alias("long_avg")
    )
    joined = short.join(long, "industry")
    return (
        joined.select("industry", F.abs(F.col("long_avg") - F.col("short_avg")).alias("difference"))
        .orderBy(F.col("difference").desc_nulls_last(), F.col("industry").asc())
        .limit(k)
    )


def restated_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily totals recomputed from all fact rows of the given dates only."""
    return daily_totals(facts.join(dates, "date", "left_semi")).select(*DAILY_TOTAL_COLUMNS)


def store_daily_totals(totals: DataFrame, path: str) -> None:
    """Replace the stored daily totals of exactly the dates in ``totals``."""
    write_partitioned(totals, path)
