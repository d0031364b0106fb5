"""Top industry movers: 24-hour against 30-day mean order amount.

The long window holds fact rows dated on or after as_of's date minus
``days`` (31 dates, including the last 24 hours) and stamped at or before
as_of; the short window holds rows with as_of - ``hours`` <= timestamp <=
as_of. Both windows come from one scan with conditional aggregates: the date
bounds are literals on the partition column, so only the needed partitions
are read, and the ten-ish industries collapse in map-side partial
aggregation before the single shuffle. Sums do not depend on the order of
addition, so industries with equal amounts tie and rank by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.sums import digits, exact_mean, exact_sum, sum_digits, total
from orderpulse.functions.windows import as_instant, as_of_bound, days_cutoff, hours_cutoff, ts_literal

WINDOW_AVERAGE_COLUMNS = ["industry", "long_rows", "long_avg", "short_rows", "short_avg", "difference"]


def _window_flags(facts: DataFrame, as_of, days: int, hours: int, keep: tuple[str, ...] = ()) -> DataFrame:
    inst = as_instant(as_of)
    upper = as_of_bound(as_of)
    in_long = F.col("date") >= days_cutoff(as_of, days)
    in_short = F.col("timestamp") >= hours_cutoff(as_of, hours)
    if upper is not None:
        in_long = in_long & (F.col("timestamp") <= upper)
        in_short = in_short & (F.col("timestamp") <= upper)
        # Literal bounds on the partition column: the scan reads only the
        # dates either window can touch.
        first = min(inst.date() - dt.timedelta(days=days), (inst - dt.timedelta(hours=hours)).date())
        scan = facts.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(inst.date())))
    else:
        scan = facts.where(F.col("date") >= F.least(days_cutoff(None, days), F.to_date(hours_cutoff(None, hours))))
    return scan.where(in_long | in_short).select(
        "industry", "amount", *keep, in_long.alias("in_long"), in_short.alias("in_short")
    )


def industry_window_averages(facts: DataFrame, as_of=None, days: int = 30, hours: int = 24) -> DataFrame:
    """Per industry: long and short window row counts, mean amounts and gap."""
    flagged = _window_flags(facts, as_of, days, hours)
    agg = flagged.groupBy("industry").agg(
        F.count(F.when(F.col("in_long"), 1)).alias("long_rows"),
        exact_mean(F.when(F.col("in_long"), F.col("amount"))).alias("long_avg"),
        F.count(F.when(F.col("in_short"), 1)).alias("short_rows"),
        exact_mean(F.when(F.col("in_short"), F.col("amount"))).alias("short_avg"),
    )
    return agg.select(
        "industry",
        "long_rows",
        "long_avg",
        "short_rows",
        "short_avg",
        F.abs(F.col("long_avg") - F.col("short_avg")).alias("difference"),
    )


def hourly_sums(facts: DataFrame) -> DataFrame:
    """Rows, non-NULL amounts and their sums per industry and UTC hour.

    The sums are exact and can be merged with :func:`merge_hourly_sums`.
    """
    return (
        facts.where(F.col("timestamp").isNotNull())
        .groupBy("industry", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("amount").alias("n"), sum_digits(digits(F.col("amount"))).alias("sums"))
    )


def merge_hourly_sums(sums: DataFrame) -> DataFrame:
    """Sums of several sets of fact rows as one row per industry and hour."""
    return sums.groupBy("industry", "hour").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"), sum_digits(F.col("sums")).alias("sums"))


def first_hour_needed(as_of, days: int = 30, hours: int = 24) -> dt.datetime:
    """Where the hours begin that windows ending at as_of, or later, can hold."""
    inst = as_instant(as_of)
    return min(dt.datetime.combine(inst.date() - dt.timedelta(days=days), dt.time()), _hour(inst - dt.timedelta(hours=hours)))


def _hour(inst: dt.datetime) -> dt.datetime:
    return inst.replace(minute=0, second=0, microsecond=0)


def window_averages_from_hours(sums: DataFrame, facts: DataFrame, as_of, days: int = 30, hours: int = 24) -> DataFrame:
    """:func:`industry_window_averages` from hourly sums of all fact rows.

    Of ``facts`` only the two hours are read that as_of and the start of the
    short window cut in two.
    """
    inst = as_instant(as_of)
    start = inst - dt.timedelta(hours=hours)
    long_start = ts_literal(dt.datetime.combine(inst.date() - dt.timedelta(days=days), dt.time()))
    last, cut = _hour(inst), _hour(start)
    hour, stamp = F.col("hour"), F.col("timestamp")
    whole = sums.where((hour >= ts_literal(first_hour_needed(inst, days, hours))) & (hour < ts_literal(last))).select(
        "industry", "rows", "n", "sums", (hour >= long_start).alias("in_long"), (hour > ts_literal(cut)).alias("in_short")
    )
    in_last = (stamp >= ts_literal(last)) & (stamp <= ts_literal(inst))
    in_cut = (stamp >= ts_literal(start)) & (stamp < ts_literal(min(cut + dt.timedelta(hours=1), last)))
    parts = facts.where(F.col("date").isin(last.date(), cut.date())).where(in_last | in_cut).select(
        "industry", F.lit(1).cast("bigint").alias("rows"), F.col("amount").isNotNull().cast("bigint").alias("n"), digits(F.col("amount")).alias("sums"),
        (in_last & (stamp >= long_start)).alias("in_long"), (stamp >= ts_literal(start)).alias("in_short"),
    )
    aggregates = []
    for window in ("long", "short"):
        inside = lambda name: F.when(F.col(f"in_{window}"), F.col(name))
        mean = F.try_divide(total(sum_digits(inside("sums"))), F.sum(inside("n")))
        aggregates += [F.coalesce(F.sum(inside("rows")), F.lit(0)).alias(f"{window}_rows"), mean.alias(f"{window}_avg")]
    averages = whole.unionByName(parts).where("in_long OR in_short").groupBy("industry").agg(*aggregates)
    return averages.withColumn("difference", F.abs(F.col("long_avg") - F.col("short_avg"))).select(*WINDOW_AVERAGE_COLUMNS)


def rank_movers(averages: DataFrame, k: int = 3) -> DataFrame:
    """Industries present in both windows, largest difference first; ties by
    industry, NULL differences last; at most k rows."""
    both = averages.where((F.col("long_rows") > 0) & (F.col("short_rows") > 0))
    return both.orderBy(F.col("difference").desc_nulls_last(), F.col("industry").asc()).limit(k).select(
        "industry", "difference"
    )


def top_industry_movers(facts: DataFrame, as_of=None, days: int = 30, hours: int = 24, k: int = 3) -> DataFrame:
    """The k industries whose short-window mean moved most against the long one."""
    return rank_movers(industry_window_averages(facts, as_of, days, hours), k)


def mover_contributions(facts: DataFrame, as_of=None, days: int = 30, hours: int = 24, k: int = 3) -> DataFrame:
    """How much each customer adds to the means of the top movers.

    A customer's part of a window's mean is the sum of its amounts there over
    the number of all the industry's amounts, so the parts add up to the mean.
    Only the ranking, at most k rows, is broadcast.
    """
    order = Window.orderBy(F.col("difference").desc_nulls_last(), F.col("industry").asc())
    ranking = top_industry_movers(facts, as_of, days, hours, k).withColumn("rank", F.row_number().over(order).cast("int"))
    flagged = _window_flags(facts, as_of, days, hours, ("customer_id",)).where(F.col("amount").isNotNull())
    moved = flagged.join(F.broadcast(ranking.where(F.col("difference").isNotNull())), "industry")
    sums = [
        f(F.when(F.col(f"in_{w}"), F.col("amount"))).alias(f"{w}_{name}") for w in ("short", "long") for name, f in (("sum", F.sum), ("n", F.count))
    ]
    customers = moved.groupBy("rank", "industry", "customer_id").agg(*sums)
    totals = customers.groupBy("industry").agg(F.sum("short_n").alias("short_all"), F.sum("long_n").alias("long_all"))
    parts = customers.join(F.broadcast(totals), "industry").select(
        "rank", "industry", "customer_id", *[(F.coalesce(f"{w}_sum", F.lit(0.0)) / F.col(f"{w}_all")).alias(f"{w}_part") for w in ("short", "long")]
    )
    return parts.withColumn("contribution", F.col("short_part") - F.col("long_part"))


def daily_totals(facts: DataFrame) -> DataFrame:
    """Per date and industry: rows, non-NULL amounts and their sum, plus the
    same for rows stamped exactly at midnight (they also belong to windows
    ending at that midnight)."""
    midnight = F.col("timestamp") == F.col("date").cast("timestamp")
    return (
        facts.where(F.col("date").isNotNull())
        .groupBy("date", "industry")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("amount").alias("n"),
            exact_sum("amount").alias("s"),
            F.count(F.when(midnight, 1)).alias("m_rows"),
            F.count(F.when(midnight, F.col("amount"))).alias("m_n"),
            exact_sum(F.when(midnight, F.col("amount"))).alias("m_s"),
        )
    )


def movers_backtest(
    facts: DataFrame,
    first: dt.date,
    last: dt.date,
    days: int = 30,
    hours: int = 24,
    k: int = 3,
) -> DataFrame:
    """The top-movers ranking at midnight of every date in [first, last].

    Rows are first rolled up per date and industry; each daily total then
    fans out to the handful of as-of dates whose windows contain it, so the
    work is bounded by dates x industries, not by orders x dates. For
    as_of = d 00:00 the long window is dates d-days .. d-1 plus rows stamped
    exactly d 00:00; the short window (hours a multiple of 24) is dates
    d-hours/24 .. d-1 plus the same midnight rows.
    """
    if hours % 24:
        raise ValueError("a midnight backtest needs a window of whole days")
    short_days = hours // 24
    spread = max(days, short_days)
    totals = daily_totals(facts.where(F.col("date").between(F.lit(first - dt.timedelta(days=spread)), F.lit(last))))
    # Each daily total contributes to as_of dates date+1 .. date+spread
    # (full day) and to as_of = date itself (its midnight rows only).
    fan = totals.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(spread))).alias("lag")
    ).withColumn("as_of_date", F.date_add("date", F.col("lag")))
    fan = fan.where((F.col("as_of_date") >= F.lit(first)) & (F.col("as_of_date") <= F.lit(last)))
    full = F.col("lag") >= 1
    in_long = full & (F.col("lag") <= days)
    in_short = full & (F.col("lag") <= short_days)
    at_midnight = F.col("lag") == 0
    agg = fan.groupBy("as_of_date", "industry").agg(
        F.sum(F.when(in_long, F.col("rows")).when(at_midnight, F.col("m_rows")).otherwise(0)).alias("long_rows"),
        F.sum(F.when(in_long, F.col("n")).when(at_midnight, F.col("m_n")).otherwise(0)).alias("long_n"),
        exact_sum(F.when(in_long, F.col("s")).when(at_midnight, F.col("m_s"))).alias("long_s"),
        F.sum(F.when(in_short, F.col("rows")).when(at_midnight, F.col("m_rows")).otherwise(0)).alias("short_rows"),
        F.sum(F.when(in_short, F.col("n")).when(at_midnight, F.col("m_n")).otherwise(0)).alias("short_n"),
        exact_sum(F.when(in_short, F.col("s")).when(at_midnight, F.col("m_s"))).alias("short_s"),
    )
    long_avg = F.when(F.col("long_n") > 0, F.col("long_s") / F.col("long_n"))
    short_avg = F.when(F.col("short_n") > 0, F.col("short_s") / F.col("short_n"))
    scored = agg.where((F.col("long_rows") > 0) & (F.col("short_rows") > 0)).select(
        F.col("as_of_date").cast("timestamp").alias("as_of"),
        "industry",
        F.abs(long_avg - short_avg).alias("difference"),
    )
    order = Window.partitionBy("as_of").orderBy(F.col("difference").desc_nulls_last(), F.col("industry").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("as_of", F.col("rank").cast("int").alias("rank"), "industry", "difference")


def sliding_hourly_averages(facts: DataFrame, first_end: dt.datetime, last_end: dt.datetime, hours: int = 24) -> DataFrame:
    """Per hourly window end e in [first_end, last_end] and industry: rows and
    mean amount over e - hours <= timestamp <= e.

    Rows are rolled up per industry and hour first, split into rows stamped
    exactly on the hour (covered by hours + 1 ends) and the rest (covered by
    ``hours`` ends); each hourly total then fans out to its ends.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    on_hour = F.col("timestamp") == hour
    hourly = (
        facts.where(F.col("timestamp").isNotNull() & F.col("date").between(F.lit((first_end - dt.timedelta(hours=hours + 1)).date()), F.lit(last_end.date())))
        .groupBy("industry", hour.alias("hour"), on_hour.alias("on_hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("amount").alias("n"), exact_sum("amount").alias("s"))
    )
    start = F.when(F.col("on_hour"), F.lit(0)).otherwise(F.lit(1))
    fan = hourly.select(
        "*", F.explode(F.sequence(start, F.lit(hours))).alias("step")
    ).withColumn("window_end", F.col("hour") + F.make_dt_interval(hours=F.col("step")))
    lo = F.to_timestamp(F.lit(first_end.strftime("%Y-%m-%dT%H:%M:%SZ")))
    hi = F.to_timestamp(F.lit(last_end.strftime("%Y-%m-%dT%H:%M:%SZ")))
    fan = fan.where((F.col("window_end") >= lo) & (F.col("window_end") <= hi))
    agg = fan.groupBy("window_end", "industry").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), exact_sum("s").alias("s")
    )
    return agg.select(
        "window_end",
        "industry",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("amount_avg"),
    )
