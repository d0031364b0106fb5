"""Document quality from the text and from where the document comes from.

A logistic classifier turns the look of a text (letters, symbols, capitals,
word lengths) into a probability of good quality. The average evidence of each
site, and of each section of a site, is shrunk by empirical Bayes: a sparse
section leans on its site, a sparse site on the whole corpus, and how far is
estimated from how much sites really differ. The section's posterior, as
its other documents make it, then shifts the document's own odds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import row_number, single, stored, text_blocks
from orderpulse.llm.words import split_words, text_bytes

BLOCK_BYTES = 8 << 20
SAMPLE_ROWS = 8_000
#: Kinds of bytes whose shares describe a text.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"?()-", "!", "#$%&*@^~=+", "|/\\<>{}[]_", "\n")


def score_quality(
    docs: DataFrame, labels: DataFrame, places: DataFrame | None = None, site: str = "source", section: str = "lang", id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """How likely each document is of good quality.

    ``labels`` holds ids and ``quality`` (1 good, 0 poor); at most
    ``sample_rows`` labelled documents, spread evenly by a hash of their ids,
    fit the classifier. ``places`` says where documents were fetched: ids with
    a ``host`` and a ``path``, which take the place of site and section; of
    several for a document the first in order counts. Columns: ``row`` (a number for each row of the scan),
    the id, the site, the section, ``evidence`` (from the text alone),
    ``site_quality`` and ``section_quality`` (posterior means without the document's own evidence), ``score`` and
    ``kept`` (a score of at least 0.5). NULL sites and sections are groups of
    their own; a NULL text is an empty one; repeated rows count each time.
    Without labels everything is kept. ``docs`` must be a plain scan of stored
    tables, which numbers its rows the same way each time.
    """
    rows = docs.select(
        row_number(docs).alias("row"), F.col(id_column).alias("id"), F.col(site).alias("site"), F.col(section).alias("section"), F.col(text_column).alias("text")
    )
    known = labels.select(F.col(id_column).alias("id"), F.col("quality").alias("quality")).dropna().groupBy("id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    learnt = rows.join(F.broadcast(sample), "id").select("text", "quality").mapInArrow(_features_of, "features array<double>, quality double").toArrow()
    weights = fit(learnt)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    evidence = rows.mapInArrow(_evidence(weights), f"row bigint, id {types['id']}, site {types['site']}, section {types['section']}, evidence double")
    evidence = stored(evidence if places is None else _placed(evidence, places, id_column), "quality")

    sections = evidence.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_good").alias("good")).first()
    mean = min(max((total["good"] or 0.0) / max(total["n"] or 0, 1), 0.001), 0.999)
    sites, site_prior = _shrunk(sites, "site_n", "site_good", F.lit(mean), "site_quality")
    joined = sections.join(sites, sections["site"].eqNullSafe(sites["site"])).drop(sites["site"])
    _, section_prior = _shrunk(joined, "n", "good", F.col("site_quality"), "section_quality")
    groups = joined.select(F.col("site").alias("s"), F.col("section").alias("t"), "n", "good", "site_n", "site_good")
    others = lambda parent, strength, n, good: (parent * strength + F.col(good) - F.col("evidence")) / (strength + F.col(n) - 1)
    score = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("section_quality")) - _logit(F.lit(mean)))))
    return (
        evidence.join(groups, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
        .withColumn("site_quality", others(F.lit(mean), site_prior, "site_n", "site_good"))
        .withColumn("section_quality", others(F.col("site_quality"), section_prior, "n", "good"))
        .select("row", "id", "site", "section", "evidence", "site_quality", "section_quality", score.alias("score"), (score >= 0.5).alias("kept"))
        .withColumnsRenamed({"id": id_column, "site": site, "section": section})
    )


def _placed(evidence: DataFrame, places: DataFrame, id_column: str) -> DataFrame:
    """Evidence with host and path as site and section where they are known."""
    known = places.where(F.col("host") != "").groupBy(F.col(id_column).alias("id")).agg(F.min(F.struct("host", "path")).alias("place"))
    found = F.col("place").isNotNull()
    return evidence.join(known, "id", "left").select(
        "row", "id", F.when(found, F.col("place.host")).otherwise(F.col("site")).alias("site"), F.when(found, F.col("place.path")).otherwise(F.col("section")).alias("section"), "evidence"
    )


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, n: str, good: str, parent: Column, name: str) -> tuple[DataFrame, float]:
    """Posterior means of groups under a beta prior around their parent's mean, and its strength.

    The prior's strength follows from the spread of the groups beyond what
    chance explains, and lies between 1 and 10,000 documents.
    """
    parent = F.greatest(F.lit(0.001), F.least(F.lit(0.999), parent))
    chi = F.pow(F.col(good) - F.col(n) * parent, 2) / (F.col(n) * parent * (1 - parent))
    seen = groups.agg(F.sum(chi).alias("chi"), F.count("*").alias("groups"), F.sum(n).alias("n")).first()
    excess = (seen["chi"] or 0.0) - seen["groups"]
    alike = excess / max((seen["n"] or 0) - seen["groups"], 1)
    strength = min(max(1 / alike - 1, 1.0), 10_000.0) if alike > 0 else 10_000.0
    return groups.withColumn(name, (parent * strength + F.col(good)) / (strength + F.col(n))), strength


def look(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text that describe what it looks like."""
    words = split_words(texts)
    _, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    kind = np.full(256, len(KINDS))
    for i, letters in enumerate(KINDS):
        kind[list(letters.encode())] = i
    width = len(KINDS) + 1
    owner = np.repeat(np.arange(len(sizes)) * width, sizes)
    counts = np.bincount(owner + kind[words.body], minlength=len(sizes) * width).reshape(-1, width)
    number, length = np.maximum(words.counts, 1), np.maximum(sizes, 1)
    shares = np.log((counts + 0.5) / (length[:, None] + 5))
    return np.column_stack([shares, np.log(length), np.log(length / number)])


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        yield pa.RecordBatch.from_arrays([pa.array(list(look(single(block.column("text"))))), single(block.column("quality")).cast(pa.float64())], names=["features", "quality"])


def fit(sample: pa.Table, steps: int = 30) -> dict[str, np.ndarray] | None:
    """Logistic regression by Newton's method on standardised numbers and their squares."""
    y = np.array(sample.column("quality").to_pylist(), float)
    if len(set(y.tolist())) < 2:
        return None
    x = np.array(sample.column("features").to_pylist())
    mean, deviation = x.mean(0), x.std(0) + 1e-6
    z = _design((x - mean) / deviation)
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + np.eye(len(w))
        w -= np.linalg.solve(hessian, z.T @ (p - y) + w)
    return {"mean": mean, "deviation": deviation, "w": w}


def _design(z: np.ndarray) -> np.ndarray:
    z = np.clip(z, -8, 8)
    return np.column_stack([np.ones(len(z)), z, z**2])


def _evidence(weights: dict[str, np.ndarray] | None) -> Callable:
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            if weights is None:
                p = np.ones(block.num_rows)
            else:
                z = _design((look(single(block.column("text"))) - weights["mean"]) / weights["deviation"])
                p = 1 / (1 + np.exp(-np.clip(z @ weights["w"], -30, 30)))
            block = block.drop_columns(["text"]).append_column("evidence", pa.array(p))
            yield from block.to_batches()

    return evidence
