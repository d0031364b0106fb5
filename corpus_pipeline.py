"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has stored and keeps the columns of the
documents; the last returns where each piece of text lies in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderpulse.llm.benchmark_overlap import mark_benchmark_overlap
from orderpulse.llm.blocks import stored, without_rows
from orderpulse.llm.exact_copies import mark_copies
from orderpulse.llm.host_reputation import sources_of_documents
from orderpulse.llm.near_copies import mark_near_copies
from orderpulse.llm.packing import pack_documents
from orderpulse.llm.quality import score_quality


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    places = sources_of_documents(spark.read.parquet(f"{folder}/pages.parquet"))
    return without_rows(docs, score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), places).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return mark_copies(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_rows(docs, mark_near_copies(docs).where("not kept"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_rows(docs, mark_benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 1,024."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [("quality", drop_poor), ("exact copies", drop_copies), ("near copies", drop_near_copies), ("benchmark", drop_benchmark), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
