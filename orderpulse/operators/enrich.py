"""Attaching orders to their customers' industries.

The same transformations run on batch DataFrames (history backfill, topic
replays) and on streaming ones (the live topic): order headers are joined to
the customer industry map on ``customer_id`` as exact text. Orders of a
customer with several industries yield one fact row per industry, each with
the full amount. Catalyst picks the join strategy from table statistics;
adaptive execution splits a hot customer's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.customers import split_industries
from orderpulse.functions.orders import decode_payload, order_date, parse_order
from orderpulse.schemas import FACT_COLUMNS

HEADER_COLUMNS = ["order_id", "customer_id", "amount", "timestamp", "date"]


def message_headers(records: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Parse topic records into order headers (lines are not materialised).

    ``keep`` names record columns passed through unchanged.
    """
    keep = list(keep)
    parsed = records.select(*keep, parse_order(decode_payload("value"), header_only=True).alias("o"))
    return parsed.select(
        *keep,
        "o.order_id",
        "o.customer_id",
        "o.amount",
        "o.timestamp",
        order_date(F.col("o.timestamp")).alias("date"),
    )


def _hash96(*cols):
    """A 96-bit hash (xxHash64 and Murmur3, two independent functions) of
    the given columns, nested arrays and structs included. Spark's hashes
    skip NULLs, so each column's NULL flag is hashed too: (NULL, 'x') and
    ('x', NULL) hash differently."""
    parts = [x for c in cols for x in (c, c.isNull())]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def lines_digest(lines="order_lines"):
    """A 96-bit hash of an order's lines, so exact-row de-duplication
    shuffles 12 bytes instead of the whole array. Rows are only ever
    compared with rows of the same order header, where a collision of both
    hash functions is beyond practical reach."""
    return _hash96(F.col(lines), _null_marks(lines))


def row_digest():
    """A 96-bit hash of a whole order row."""
    return _hash96(*[F.col(c) for c in ("order_id", "customer_id", "order_lines", "amount", "timestamp")], _null_marks("order_lines"))


def _null_marks(lines: str):
    """A number for each line that tells which of its fields are NULL. Hashes
    skip NULLs inside arrays too; with these, an empty line, a missing field
    and the number of lines all count."""
    fields = ("product_id", "volume", "price")
    return F.transform(lines, lambda l: sum((l.getField(f).isNull().cast("int") * 2**i for i, f in enumerate(fields, 1)), l.isNull().cast("int")))


def history_headers(history: DataFrame) -> DataFrame:
    """Order headers of the history, lines equal in every column loaded once."""
    keyed = history.select(
        "order_id", "customer_id", "amount", "timestamp", lines_digest().alias("lines_digest")
    )
    distinct = keyed.dropDuplicates(["order_id", "customer_id", "amount", "timestamp", "lines_digest"])
    return distinct.select(
        "order_id", "customer_id", "amount", "timestamp", order_date(F.col("timestamp")).alias("date")
    )


def matched_rows(headers: DataFrame, industry_map: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Fact rows: one per order and industry item of its customer.

    ``keep`` names header columns carried along after the fact columns.
    """
    items = industry_map.where(F.col("industry").isNotNull())
    joined = headers.join(items, headers["customer_id"] == items["known_id"], "inner")
    return joined.select(*FACT_COLUMNS, *keep)


def unmatched_rows(headers: DataFrame, industry_map: DataFrame, source: str, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Orders no industry could be attached to, with the reason.

    ``keep`` names header columns carried along at the end.
    """
    joined = headers.join(industry_map, headers["customer_id"] == industry_map["known_id"], "left")
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer_id")
        .when(F.col("known_id").isNull(), "unknown_customer")
        .otherwise("no_industry")
    )
    return joined.where(F.col("industry").isNull()).select(
        F.lit(source).alias("source"), "order_id", "customer_id", "timestamp", "amount", reason.alias("reason"), *keep
    )


def versioned_rows(headers: DataFrame, versions: DataFrame, at: str = "timestamp"):
    """Join each order to the customer version valid at ``at``.

    An equi-join on the customer id with the validity range as a join
    condition: each order meets only its own customer's few versions.
    """
    v = versions.select(
        F.col("customer_id").alias("v_customer_id"),
        "company_name",
        "specialized_industries",
        "valid_from",
        "valid_to",
    )
    cond = (
        (headers["customer_id"] == v["v_customer_id"])
        & (v["valid_from"] <= headers[at])
        & (v["valid_to"].isNull() | (headers[at] < v["valid_to"]))
    )
    return headers.join(v, cond, "left")


def point_in_time_rows(headers: DataFrame, versions: DataFrame, at: str = "timestamp"):
    """Fact rows and unmatched orders using the customer version valid at
    the order time (or at the column ``at``) instead of the current one.
    """
    joined = versioned_rows(headers, versions, at)
    items = F.when(
        F.col("specialized_industries").isNotNull() & (F.col("specialized_industries") != ""),
        split_industries(),
    )
    exploded = joined.select(*HEADER_COLUMNS, "v_customer_id", F.explode_outer(items).alias("industry"))
    matched = exploded.where(F.col("industry").isNotNull()).select(*FACT_COLUMNS)
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer_id")
        .when(F.col("v_customer_id").isNull(), "unknown_customer")
        .otherwise("no_industry")
    )
    unmatched = exploded.where(F.col("industry").isNull()).select(
        F.lit("history").alias("source"), "order_id", "customer_id", "timestamp", "amount", reason.alias("reason")
    )
    return matched, unmatched
