"""Passages of benchmark items in training documents.

The windows of the benchmark are broadcast as a hash set, keyed by the longest
word of each window. One scan goes over the words of all documents; a word that
is a key is followed by a comparison of the whole window around it, so every
hit is verified word by word. A benchmark too large to broadcast goes in blocks
of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import lower_ascii, row_number

#: Everything in ASCII that is neither a lower-case letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows that are broadcast at once; at about 300 bytes each this is some 60 MB.
WINDOWS_AT_ONCE = 200_000


def words_of(text: Column) -> Column:
    """Lower-cased words; none for NULL."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS, -1), "")


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of all items with their item, key word and its place.

    An item with fewer words than ``window`` is one window; one without words
    has none.
    """
    items = benchmark.select(F.col(id_column).alias("item_id"), words_of(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("passage")).distinct()
    longest = F.array_max(F.transform("passage", lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    keyed = windows.withColumn("key", longest)
    return keyed.select("item_id", "passage", "key", (F.array_position("passage", F.col("key")) - 1).cast("int").alias("place"))


def mark_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text", windows_at_once: int = WINDOWS_AT_ONCE
) -> DataFrame:
    """Which words of each document lie in windows of benchmark items.

    Columns: ``row`` (a number for each row of the scan), the id, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of
    items with occurring windows, as sorted strings) and ``spans`` (first word
    and number of words of each occurrence). NULL and empty texts have no words
    and no hits; an item with a NULL id marks words but is not listed. Rows
    with a NULL or repeated id are judged like all others. ``docs`` must be a
    plain scan of stored tables, which numbers its rows the same way each time.
    """
    windows = benchmark_windows(benchmark, window)
    blocks = max(1, -(-windows.count() // windows_at_once))
    scanned = docs.select(
        row_number(docs).alias("row"), F.col(id_column).alias("doc_id"), F.concat(F.array(F.lit("")), words_of(F.col(text_column))).alias("words")
    ).select("row", "doc_id", "words", F.posexplode("words").alias("at", "word"))
    hits = reduce(DataFrame.unionAll, (_hits(scanned, windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == b), b == 0) for b in range(blocks)))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return (
        hits.groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_set("item").alias("items"), F.collect_set("span").alias("spans"))
        .select("row", F.col("doc_id").alias(id_column), "n_words", F.size(inside).cast("bigint").alias("n_hit"), F.array_sort("items").alias("items"), F.array_sort("spans").alias("spans"))
    )


def _hits(scanned: DataFrame, windows: DataFrame, with_documents: bool) -> DataFrame:
    """Verified occurrences; with documents, one more row for each document.

    Every document's word list begins with an empty word, which stands for the
    document itself and finds the one window that is no window.
    """
    whole = windows.sparkSession.range(1 if with_documents else 0).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"), F.lit(None).cast("array<string>").alias("passage"), F.lit("").alias("key"), F.lit(0).alias("place")
    )
    first = F.col("at") - F.col("place")
    verified = (first > 0) & (F.slice("words", F.greatest(first, F.lit(1)) + 1, F.size("passage")) == F.col("passage"))
    span = F.when(F.col("passage").isNotNull(), F.struct(first.alias("start"), F.size("passage").alias("length")))
    return scanned.join(F.broadcast(windows.unionByName(whole)), (F.col("word") == F.col("key")) & (F.col("passage").isNull() | verified)).select(
        "row", "doc_id", (F.size("words") - 1).cast("bigint").alias("n_words"), F.col("item_id").cast("string").alias("item"), span.alias("span")
    )
