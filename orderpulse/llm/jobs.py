"""Corpus jobs over stored tables: each takes a session and the tables' folder.

They apply the operators of this package to whole tables and reduce texts to
digests, so that results stay small and can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.benchmark_overlap import mark_benchmark_overlap
from orderpulse.llm.blocks import run_starts, stored
from orderpulse.llm.exact_copies import mark_copies
from orderpulse.llm.fingerprints import mark_similar_fingerprints
from orderpulse.llm.host_reputation import judge_pages, sources_of_documents
from orderpulse.llm.line_chunks import drop_repeated_lines
from orderpulse.llm.near_copies import mark_near_copies
from orderpulse.llm.packing import pack_documents
from orderpulse.llm.prefix_trie import conversation_paths, grow_trie, node_of
from orderpulse.llm.quality import score_quality
from orderpulse.llm.repeated_passages import remove_repeated_passages
from orderpulse.llm.secrets import find_secrets
from orderpulse.llm.toxicity import score_toxicity
from orderpulse.llm.whitening import whiten

#: Verdicts on hosts and paths that no reputation overrides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of those with the same text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    marked = mark_near_copies(_table(spark, folder, "documents"), shingle=4)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return mark_similar_fingerprints(_table(spark, folder, "documents"), shingle=4, most_bits=4)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the eight components with the largest variance, each scaled to variance one."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labels."""
    labels = _table(spark, folder, "labels")
    scores = score_toxicity(_table(spark, folder, "documents"), labels.where(~_held_out()))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out() -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores from each text and from the host and path it was fetched from.

    Documents without a page are grouped by their source and language.
    """
    places = sources_of_documents(_table(spark, folder, "pages"))
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), places).drop("row")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without groups of lines that earlier documents have."""
    return drop_repeated_lines(_table(spark, folder, "documents")).drop("row")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each known kind."""
    found = find_secrets(_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in ten-word passages of benchmark items."""
    marked = mark_benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by rules and by how good the labelled pages of their hosts are.

    A page's outcome is the quality label of the document made from it.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    outcomes = sources_of_documents(pages).join(_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")), "doc_id").select("page_id", "good")
    return judge_pages(pages, outcomes, URL_RULES)


def conversation_tree(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """The prefix trie of conversations, and a digest of the ids that end at each node."""
    paths = stored(conversation_paths(turns, everyone), "conversations")
    nodes = grow_trie(paths)
    ends = paths.select(node_of(F.col("path")).alias("node_id"), "conv_id")
    digests = ends.repartition("node_id").sortWithinPartitions("node_id", "conv_id").mapInArrow(_digest_ids, "node_id binary, ends_sha256 string")
    return nodes.join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, of which only the digest so far is held."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        if not batch.num_rows:
            continue
        done = []
        bounds = [*run_starts(batch, ["node_id"]).tolist(), batch.num_rows]
        ids = batch.column("conv_id").to_pylist()
        for at, to in zip(bounds[:-1], bounds[1:], strict=True):
            node = batch.column("node_id")[at].as_py()
            joined = ",".join(map(str, ids[at:to])).encode()
            if node == last:
                digest.update(b"," + joined)
                continue
            if last is not None:
                done.append((last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(joined)
        yield _digest_rows(done)
    if last is not None:
        yield _digest_rows([(last, digest.hexdigest())])


def _digest_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node_id", "ends_sha256"])
