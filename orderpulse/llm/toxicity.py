"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples need labels. Everything else in the sample counts as
unlabelled, toxic texts among it included. A logistic classifier minimises the
non-negative positive-unlabelled risk: the class prior says how much of the
unlabelled loss belongs to hidden toxic texts, that part is taken off, and when
the rest would turn negative, which means overfitting, the step is reversed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import single, stored, text_blocks
from orderpulse.llm.words import mix, span_hashes, split_words

BLOCK_BYTES = 8 << 20
SAMPLE_ROWS = 12_000
MOST_FEATURES = 4_000
BITS = 20
#: Whole words and their first bytes are features; derived words share their beginning.
BEGINNINGS = (5, 7)
#: Everything in ASCII that is neither a letter nor a digit.
SEPARATORS = (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The id and the toxicity ``score`` (0 to 1) of every document.

    ``labels`` holds ids and ``toxic`` (1 for confirmed examples). The
    classifier is fitted on at most ``sample_rows`` labelled documents, spread
    evenly by a hash of their ids. Their texts stay on the executors: the driver
    gets at most ``MOST_FEATURES`` numbers for each. Scoring reads every document
    and its whole text. NULL and empty texts get the score of a text without known features.
    Rows with a NULL or repeated id are scored like all others. Without usable
    labels every score is the same.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").alias("toxic")).dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double")).alias("p")).first()["p"] or 0.0
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    learnt = rows.join(F.broadcast(sample), "id").select("text", (F.col("toxic") == 1).alias("toxic"))
    model = train(stored(learnt.mapInArrow(_features_of, "toxic boolean, features array<int>"), "toxicity"), share)
    return rows.mapInArrow(_scorer(model), f"id {id_type}, score double").withColumnRenamed("id", id_column)


def _scorer(model: ToxicityModel) -> Callable:
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[used] = values
        own = ToxicityModel(weights, bias)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([single(block.column("id")), pa.array(own.scores(single(block.column("text"))))], names=["id", "score"])

    return score


@dataclass
class ToxicityModel:
    """Weights of hashed features; a text's score comes from the distinct ones in it."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        number, feature = text_features(texts, self.weights != 0)
        total = np.bincount(number, self.weights[feature], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def text_features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs, of all features or the used ones."""
    words = split_words(texts, SEPARATORS, lower=True)
    owner = words.text_of()
    found = []
    for salt, size in enumerate((None, *BEGINNINGS)):
        hashes = words.hashes if size is None else span_hashes(words.body, words.starts, np.minimum(words.ends, words.starts + size), lower=True)
        feature = (mix(hashes + np.uint64(salt)) >> np.uint64(64 - BITS)).astype(np.int64)
        pair = owner << BITS | feature
        found.append(pair if used is None else pair[used[feature]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        number, feature = text_features(single(block.column("text")))
        bounds = np.searchsorted(number, np.arange(block.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([single(block.column("toxic")), pa.ListArray.from_arrays(bounds, feature.astype(np.int32))], names=["toxic", "features"])


def train(sample: DataFrame, prior: float, most_features: int = MOST_FEATURES, steps: int = 200) -> ToxicityModel:
    """Fit on documents of which ``toxic`` are confirmed; all also serve as unlabelled ones.

    ``sample`` holds ``toxic`` and the distinct ``features`` of each text. Those
    are used whose share among confirmed texts stands out most from their share
    among all. Without a toxic text every score is the prior.
    """
    weights = np.zeros(1 << BITS)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    n, p = sample.agg(F.count("*"), F.count_if("toxic")).first()
    if not p:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("everywhere"), F.count_if("toxic").alias("confirmed"))
    share = (F.col("everywhere") + 0.5) / (n + 1)
    lifted = counts.where("confirmed >= 3").select("feature", ((F.col("confirmed") / p - share) / F.sqrt(share * (1 - share) / p)).alias("lift"))
    chosen = np.array([r.feature for r in lifted.where("lift > 3").orderBy(F.desc("lift"), "feature").limit(most_features).collect()], np.int64)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        for batch in batches:
            features = batch.column("features")
            found = place[features.flatten().to_numpy()]
            bounds = np.append(0, np.cumsum(found >= 0))[features.offsets.to_numpy() - features.offsets[0].as_py()].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(bounds, found[found >= 0])], names=["toxic", "features"])

    used = sample.mapInArrow(columns, "toxic boolean, features array<int>").toArrow().combine_chunks()
    features = single(used.column("features"))
    number = np.repeat(np.arange(n), np.diff(features.offsets.to_numpy()))
    weights[chosen], bias = _minimise(number, features.flatten().to_numpy(), len(chosen), single(used.column("toxic")).to_numpy(zero_copy_only=False), prior, steps)
    return ToxicityModel(weights, bias)


def _minimise(number: np.ndarray, feature: np.ndarray, size: int, toxic: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Adam on the non-negative risk with sigmoid loss."""
    n, p = len(toxic), toxic.sum()
    w = np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(number, w[feature], minlength=n) + w[-1]
        s = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        negative_risk = s.mean() - prior * s[toxic].mean()
        slope = s * (1 - s)
        as_negative = slope / n - prior * toxic * slope / p
        each = -prior * toxic * slope / p + as_negative if negative_risk >= 0 else -as_negative
        gradient = np.append(np.bincount(feature, each[number], minlength=size), each.sum()) + 1e-6 * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])
