"""Removal of passages of lines that stand in several places of a corpus.

A hash goes over every few neighbouring lines, so a copied passage has the same
hashes wherever it stands and whatever surrounds it. Only the first place of
each hash keeps its lines. What holds few words stays in all places: closing
braces, blank lines and rules repeat in texts that have nothing else in common.
Hashes have 128 bits, and texts do not travel to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.blocks import row_number

LEAST_WORDS = 10
WORD = r"[\p{L}\p{N}]+"


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_lines: int = 2, least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts without the passages of lines that occur earlier in the corpus.

    A passage is any ``least_lines`` or more lines in a row that hold
    ``least_words`` words together; this is judged on the texts as given. Earlier means a smaller id, and within a document
    further up, without overlap; NULL ids come last, and rows with equal ids
    follow each other in the order of the scan. Columns: ``row`` (a number for
    each row of the scan), the id, ``n_lines``, ``n_removed`` and ``text``. A
    NULL text stays NULL and has no lines; an empty one has one empty line.
    Other columns are ignored. ``docs`` must be a plain scan of stored tables,
    which numbers its rows the same way each time.
    """
    rows = docs.select(row_number(docs).alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lines = F.split("text", "\n", -1)

    def hashed(at: Column) -> Column:
        passage = F.slice("lines", at, least_lines)
        return F.struct(F.xxhash64(passage).alias("hash"), F.xxhash64(F.lit(1), passage).alias("more"))

    passages = (
        rows.select("row", "doc_id", lines.alias("lines"))
        .where(F.size("lines") >= least_lines)
        .select("row", "doc_id", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("lines") - least_lines + 1), hashed)).alias("before", "passage"))
        .select("row", "doc_id", (F.col("before") + 1).alias("first"), "passage.hash", "passage.more")
    )
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "first")
    owners = passages.groupBy("hash", "more").agg(F.min(place).alias("owner"), F.count("*").alias("places")).where("places > 1")
    later = passages.join(owners.select("hash", "more", F.col("owner.row").alias("owner"), F.col("owner.first").alias("top")), ["hash", "more"]).where(
        (F.col("row") != F.col("owner")) | (F.col("first") >= F.col("top") + least_lines)
    )
    # Places that follow each other closely become one span of lines.
    order = Window.partitionBy("row").orderBy("first")
    fresh = F.coalesce((F.col("first") - F.lag("first").over(order) > least_lines).cast("int"), F.lit(1))
    spans = later.select("row", "first").withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(order))
    spans = spans.groupBy("row", "span").agg(F.min("first").alias("first"), (F.max("first") + least_lines - 1).alias("last"))
    gone = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("gone"))

    split = rows.join(gone, "row", "left").select("*", lines.alias("lines"))
    passage = lambda g: F.array_join(F.slice("lines", g["first"], g["last"] - g["first"] + 1), "\n")
    split = split.withColumn("gone", F.filter("gone", lambda g: F.regexp_count(passage(g), F.lit(WORD)) >= least_words))
    before, after = F.concat(F.array(F.lit(0)), F.col("gone.last")), F.concat(F.col("gone.first"), F.array(F.size("lines") + 1))
    left = F.flatten(F.zip_with(before, after, lambda last, first: F.slice("lines", last + 1, first - last - 1)))
    removed = F.aggregate("gone", F.lit(0), lambda n, g: n + g["last"] - g["first"] + 1)
    return split.select(
        "row", F.col("doc_id").alias(id_column), F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"), F.when(removed > 0, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text"),
    )
