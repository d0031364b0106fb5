"""Customer deliveries loaded one at a time into a stored log.

Each delivery adds one folder, ``delivered_at=<time>/``, with a row for each of
its customers: what the customer is from then on, and the version that this
closes, if any. Nothing stored before is rewritten. The tables of current
customers, of customer versions and of delivery summaries are read from the log.
Loading a delivery again replaces its own folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.windows import ts_literal
from orderpulse.session import path_exists

CONTENT = "company_name string, specialized_industries string, valid_from timestamp"
LOG = f"customer_id string, {CONTENT}, versions bigint, closed struct<{CONTENT}>, is_new boolean, rows bigint, distinct_rows bigint, delivered_at timestamp"

STATE = ["delivered_at", "company_name", "specialized_industries", "valid_from", "versions"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a customer log; none if nothing has been loaded."""
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def _latest(log: DataFrame) -> DataFrame:
    state = F.max(F.struct(*STATE)).alias("before")
    return log.groupBy("customer_id").agg(state)


def load_delivery(spark: SparkSession, path: str, delivery: DataFrame, delivered_at: dt.datetime) -> None:
    """Add one delivery, later than all that are loaded, to the log.

    Of the rows of a customer the greatest (industry list, company name)
    counts, NULL lowest. NULL is a customer id like any other.
    """
    at = ts_literal(delivered_at)
    content = F.struct("specialized_industries", "company_name").alias("content")
    repeats = delivery.repartition("customer_id").groupBy("customer_id", content).agg(F.count(F.lit(1)).alias("n"))
    chosen = repeats.groupBy("customer_id").agg(F.max("content").alias("pick"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    known = read_log(spark, path).where(F.col("delivered_at") < at).select("customer_id", F.struct(*STATE).alias("before"))
    # Grouped rather than joined: a join would send the known customers to the session for every delivery.
    both = chosen.select("customer_id", F.struct("pick", "rows", "distinct_rows").alias("now")).unionByName(known, allowMissingColumns=True)
    joined = both.groupBy("customer_id").agg(F.max("now").alias("now"), F.max("before").alias("before")).where("now IS NOT NULL").select("customer_id", "now.*", "before")
    is_new = F.col("before").isNull()
    same = F.col("pick.company_name").eqNullSafe(F.col("before.company_name")) & F.col("pick.specialized_industries").eqNullSafe(F.col("before.specialized_industries")) & ~is_new
    rows = joined.select(
        "customer_id", "pick.company_name", "pick.specialized_industries", F.when(same, F.col("before.valid_from")).otherwise(at).alias("valid_from"),
        (F.coalesce("before.versions", F.lit(0)) + F.when(same, 0).otherwise(1)).cast("bigint").alias("versions"),
        F.when(~is_new & ~same, F.struct("before.company_name", "before.specialized_industries", "before.valid_from")).alias("closed"),
        is_new.alias("is_new"), "rows", "distinct_rows", at.alias("delivered_at"),
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivered_at").parquet(path)


def current_from_log(log: DataFrame) -> DataFrame:
    """One current row per customer."""
    return _latest(log).select("customer_id", "before.company_name", "before.specialized_industries", "before.delivered_at")


def versions_from_log(log: DataFrame) -> DataFrame:
    """Every version of each customer with its validity period; open ones have no end."""
    columns = ["customer_id", "company_name", "specialized_industries", "valid_from"]
    closed = log.where("closed IS NOT NULL").select("customer_id", "closed.*", F.col("delivered_at").alias("valid_to"))
    return closed.union(_latest(log).select("customer_id", *[f"before.{c}" for c in columns[1:]], F.lit(None).cast("timestamp")))


def summaries_from_log(log: DataFrame) -> DataFrame:
    """Rows, repeats, and new, changed and unchanged ids of each delivery."""
    number = lambda condition: F.count(F.when(condition, 1))
    changed = F.col("closed").isNotNull()
    return log.groupBy("delivered_at").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), F.count(F.lit(1)).alias("ids"),
        number(F.col("is_new")).alias("new_ids"), number(changed).alias("changed_ids"), number(~F.col("is_new") & ~changed).alias("unchanged_ids"),
    )


def states_from_log(log: DataFrame) -> DataFrame:
    """What each delivery left behind: its customers' current rows, and the
    sizes of the tables of current customers and of versions after it."""
    so_far = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each delivery, so the window is small.
    sizes = summaries_from_log(log).select(
        "delivered_at", F.sum("new_ids").over(so_far).alias("current_rows"), F.sum(F.col("new_ids") + F.col("changed_ids")).over(so_far).alias("version_rows")
    )
    return log.join(sizes, "delivered_at").select("delivered_at", "customer_id", "company_name", "specialized_industries", "valid_from", "versions", "current_rows", "version_rows")
