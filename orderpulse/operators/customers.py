"""Customer deliveries: current state, version history, bridge and reports.

A delivery is a set of customer rows sharing one ``delivered_at``. Within a
delivery a customer id may repeat; the chosen row is the greatest by
(specialized_industries, company_name), comparing by code point with NULL
lowest. Everything here is a grouped aggregation or a window over a single
customer's deliveries, so no step gathers more than one customer's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.customers import has_industries, split_industries, strip_space

CUSTOMER_COLUMNS = ["customer_id", "company_name", "specialized_industries", "delivered_at"]


def delivery_choices(batches: DataFrame) -> DataFrame:
    """One chosen row per customer id and delivery.

    ``max`` of a struct orders field by field with NULL lowest, which is the
    tie rule; exact repeats collapse on their own.
    """
    pick = F.max(F.struct("specialized_industries", "company_name")).alias("pick")
    return batches.groupBy("customer_id", "delivered_at").agg(pick).select(
        "customer_id",
        F.col("pick.company_name").alias("company_name"),
        F.col("pick.specialized_industries").alias("specialized_industries"),
        "delivered_at",
    )


def current_customers(batches: DataFrame) -> DataFrame:
    """One current row per customer id: the chosen row of its latest delivery.

    A single aggregation with map-side combining, equal to upserting each
    delivery in ``delivered_at`` order.
    """
    latest = F.max(F.struct("delivered_at", "specialized_industries", "company_name")).alias("row")
    return batches.groupBy("customer_id").agg(latest).select(
        "customer_id",
        F.col("row.company_name").alias("company_name"),
        F.col("row.specialized_industries").alias("specialized_industries"),
        F.col("row.delivered_at").alias("delivered_at"),
    )


def upsert_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery into a customer table keyed by customer_id.

    Applying the same delivery again, or deliveries out of order, gives the
    same table: the row with the latest ``delivered_at`` wins and ties
    follow the delivery tie rule.
    """
    return current_customers(current.select(*CUSTOMER_COLUMNS).unionByName(delivery.select(*CUSTOMER_COLUMNS)))


def _same(a, b):
    return a.eqNullSafe(b)


def customer_versions(batches: DataFrame) -> DataFrame:
    """Every version of each customer with its validity period.

    A delivery starts a new version when its chosen company name or industry
    list differs from the previous delivery of that customer; re-sends start
    nothing. ``valid_to`` is the start of the next version, NULL when open.
    """
    chosen = delivery_choices(batches)
    by_time = Window.partitionBy("customer_id").orderBy("delivered_at")
    starts = (
        chosen.withColumn("prev_name", F.lag("company_name").over(by_time))
        .withColumn("prev_list", F.lag("specialized_industries").over(by_time))
        .withColumn("first", F.row_number().over(by_time) == 1)
        .where(
            F.col("first")
            | ~(_same(F.col("company_name"), F.col("prev_name")) & _same(F.col("specialized_industries"), F.col("prev_list")))
        )
    )
    return starts.select(
        "customer_id",
        "company_name",
        "specialized_industries",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_time).alias("valid_to"),
    )


def delivery_summary(batches: DataFrame) -> DataFrame:
    """Per delivery: rows, exact repeats, ids, and new, changed and unchanged ids."""
    counts = batches.groupBy(*CUSTOMER_COLUMNS).count()
    per_delivery_rows = counts.groupBy("delivered_at").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    chosen = delivery_choices(batches)
    by_time = Window.partitionBy("customer_id").orderBy("delivered_at")
    flagged = chosen.select(
        "delivered_at",
        F.lag("delivered_at").over(by_time).isNull().alias("is_new"),
        (
            _same(F.col("company_name"), F.lag("company_name").over(by_time))
            & _same(F.col("specialized_industries"), F.lag("specialized_industries").over(by_time))
        ).alias("is_same"),
    )
    id_counts = flagged.groupBy("delivered_at").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_ids"),
        F.count(F.when(~F.col("is_new") & ~F.col("is_same"), 1)).alias("changed_ids"),
        F.count(F.when(~F.col("is_new") & F.col("is_same"), 1)).alias("unchanged_ids"),
    )
    return per_delivery_rows.join(id_counts, "delivered_at").select(
        "delivered_at",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "ids",
        "new_ids",
        "changed_ids",
        "unchanged_ids",
    )


def customer_bridge(current: DataFrame) -> DataFrame:
    """One row per current customer and listed industry item, text as delivered."""
    return current.where(has_industries()).select(
        "customer_id", F.explode(split_industries()).alias("industry")
    )


def customer_industry_map(current: DataFrame) -> DataFrame:
    """The enrichment lookup: the bridge plus one NULL-industry row per
    current customer without industries, so one join tells matched orders,
    customers without industries and unknown customers apart.
    """
    items = F.when(has_industries(), split_industries())
    return current.select(F.col("customer_id").alias("known_id"), F.explode_outer(items).alias("industry"))


def normalized_industries(bridge: DataFrame, industries: DataFrame) -> DataFrame:
    """Bridge items trimmed and matched to the canonical names ignoring case."""
    canon = industries.select(F.lower("industry").alias("key"), F.col("industry").alias("canonical"))
    items = bridge.select("customer_id", F.lower(strip_space("industry")).alias("key"))
    return (
        items.join(canon, "key")
        .select("customer_id", F.col("canonical").alias("industry"))
        .distinct()
    )


def unknown_industry_values(bridge: DataFrame, industries: DataFrame) -> DataFrame:
    """Bridge items that are not exactly a canonical name, with usage counts."""
    unknown = bridge.join(industries.select("industry"), "industry", "left_anti")
    return unknown.groupBy(F.col("industry").alias("item")).agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


def customer_industry_counts(current: DataFrame, bridge: DataFrame) -> DataFrame:
    """Customers per listed item, plus a NULL row for customers without any."""
    listed = bridge.groupBy("industry").agg(F.countDistinct("customer_id").alias("customers"))
    without = current.where(~has_industries()).agg(
        F.lit(None).cast("string").alias("industry"), F.count(F.lit(1)).alias("customers")
    )
    return listed.unionByName(without)


def delivery_changes(versions: DataFrame, delivery: DataFrame) -> DataFrame:
    """Each customer's chosen row of a delivery flagged against its open
    version: ``is_new`` (no version yet) or ``is_same`` (company name and
    industry list unchanged, NULL equal to NULL)."""
    chosen = delivery_choices(delivery)
    open_versions = versions.where(F.col("valid_to").isNull()).select(
        F.col("customer_id").alias("o_id"),
        F.col("company_name").alias("o_name"),
        F.col("specialized_industries").alias("o_list"),
        F.lit(True).alias("o_present"),
    )
    compared = chosen.join(open_versions, chosen["customer_id"].eqNullSafe(open_versions["o_id"]), "left")
    same = _same(F.col("company_name"), F.col("o_name")) & _same(F.col("specialized_industries"), F.col("o_list"))
    return compared.select(
        "customer_id",
        "company_name",
        "specialized_industries",
        "delivered_at",
        F.col("o_present").isNull().alias("is_new"),
        (F.col("o_present").isNotNull() & same).alias("is_same"),
    )


def merge_delivery(versions: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge one delivery, later than every stored version, into a version
    table: a changed customer's open version is closed at the delivery time
    and a new one opened, a new customer gets its first version, unchanged
    re-sends change nothing. Merging the same delivery again changes
    nothing, and folding deliveries in time order gives
    :func:`customer_versions` of all of them.
    """
    changes = delivery_changes(versions, delivery).where(~F.col("is_same"))
    opened = changes.select(
        "customer_id",
        "company_name",
        "specialized_industries",
        F.col("delivered_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    closing = changes.where(~F.col("is_new")).select(F.col("customer_id").alias("c_id"), F.col("delivered_at").alias("close_at"))
    cond = versions["customer_id"].eqNullSafe(closing["c_id"]) & versions["valid_to"].isNull()
    kept = versions.join(closing, cond, "left").select(
        "customer_id", "company_name", "specialized_industries", "valid_from",
        F.coalesce(F.col("valid_to"), F.col("close_at")).alias("valid_to"),
    )
    return kept.unionByName(opened)


def summarize_delivery(versions: DataFrame, delivery: DataFrame) -> DataFrame:
    """The summary row of one delivery against the versions stored before it."""
    rows = delivery.groupBy("delivered_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*CUSTOMER_COLUMNS)).alias("distinct_rows"),
    )
    ids = delivery_changes(versions, delivery).groupBy("delivered_at").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_ids"),
        F.count(F.when(~F.col("is_new") & ~F.col("is_same"), 1)).alias("changed_ids"),
        F.count(F.when(F.col("is_same"), 1)).alias("unchanged_ids"),
    )
    return rows.join(ids, "delivered_at").select(
        "delivered_at",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "ids",
        "new_ids",
        "changed_ids",
        "unchanged_ids",
    )
