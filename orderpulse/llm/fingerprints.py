"""Near copies of documents by 64-bit fingerprints that differ in few bits.

Bits that tend to agree are grouped into parts. If two fingerprints differ in at
most k bits, then for any limits of the m parts that add up to k - m + 1 some
part differs in no more bits than its limit. So each fingerprint may choose its
own limits: dynamic programming gives the parts whose values are common low
limits, or none at all (-1), and looks further around rare ones. A fingerprint is
placed in the bucket of each part's value and in those of all values within the
chosen limits; everything that meets in a bucket is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import join_uneven, run_starts, single, stored, text_blocks, whole_runs
from orderpulse.llm.components import components

BITS = 64
BLOCK_BYTES = 8 << 20
#: Texts are cut into words a few megabytes at a time.
SLICE_BYTES = 4 << 20
SEED = 42
#: Placing a fingerprint in one more bucket costs as much as so many comparisons.
PLACING = 16
#: Values of this many bits are counted; longer parts are estimated from two of them.
COUNTED_BITS = 16
#: Fingerprints of a bucket that are compared in one task; larger buckets are dealt to several.
MOST_TOGETHER = 50_000
#: Buckets up to this size compare all their pairs at once.
SMALL = 128


def mark_similar_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, most_bits: int = 3) -> DataFrame:
    """The ``fingerprint`` of each document and its ``component_id``.

    A bit of a fingerprint is 1 if it is set in more than half the hashes of the
    text's word shingles. Words are lower-cased (A-Z); fewer words than a shingle
    are one, and texts without words, or NULL, have fingerprint zero. Documents
    are linked when at most ``most_bits`` bits differ; ``component_id`` is the
    smallest id that links reach (NULL only if all ids there are). Repeated rows
    and ids count each time. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    prints = stored(rows.mapInArrow(_fingerprints(shingle), f"doc_id {id_type}, print bigint"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(_links(distinct.select("print"), most_bits)).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    found = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "n", "component_id")
    marked = join_uneven(prints, found, "print")
    return marked.select(F.col("doc_id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(shingle: int) -> Callable:
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            prints = [fingerprint((text.as_py() or "").encode(), shingle) for text in single(block.column("text"))]
            yield pa.RecordBatch.from_arrays([single(block.column("doc_id")), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "print"])

    return fingerprints


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits that more than half the shingles of a text have in their hashes."""
    hashes, digest = 0, xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    before: list[bytes] = []
    for words in _words(text):
        words = before + words
        ends = np.cumsum([len(w) + 1 for w in words])
        joined = b" ".join(words)
        first, last = [0, *ends[:-shingle].tolist()], (ends[shingle - 1 :] - 1).tolist()
        found = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=False)], "<u8")
        counts += np.unpackbits(found.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
        hashes += len(found)
        before = words[-shingle + 1 :] if shingle > 1 else []
    if not hashes:
        return digest(b" ".join(before), SEED) if before else 0
    return int(np.packbits(2 * counts > hashes, bitorder="little").view("<u8")[0])


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, in slices that end between words."""
    at = 0
    while at < len(text):
        to = at + SLICE_BYTES
        while to < len(text) and not text[to : to + 1].isspace():
            to += 1
        yield text[at:to].lower().split()
        at = to


def _links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links that connect all fingerprints with at most ``most_bits`` bits between them."""
    n = prints.count()
    parts = group_bits(_agreement(prints, n), best_parts(n, most_bits))
    masks = [_near_masks(part, most_bits) for part in parts]
    place = _placer(parts, masks, _estimates(prints, parts, n, most_bits), most_bits)
    placed = stored(prints.mapInArrow(place, "bucket bigint, own boolean, print bigint"), "buckets")
    large = placed.groupBy("bucket").count().where(F.col("count") > MOST_TOGETHER).select("bucket", F.ceil(F.col("count") / MOST_TOGETHER).alias("blocks"))
    # In a large bucket each block meets every other one and itself.
    block, other = F.pmod(F.xxhash64("print"), F.col("blocks")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.transform(other, lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block)))
    dealt = placed.join(large, "bucket", "left").select("bucket", F.explode(pairs).alias("pair"), "own", "print")
    sorted_rows = dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    return stored(sorted_rows.mapInArrow(_compare(most_bits), "a bigint, b bigint"), "near-fingerprints")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8), bitorder="little").reshape(-1, BITS)


def _agreement(prints: DataFrame, n: int) -> np.ndarray:
    """How strongly each two bits are correlated over all fingerprints, either way."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column("print").to_numpy()).astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([both.astype(np.int64).ravel().tolist()])], names=["both"])

    counts = prints.mapInArrow(count, "both array<bigint>").select(F.posexplode("both").alias("place", "n")).groupBy("place").agg(F.sum("n")).collect()
    both = np.array([c[1] for c in sorted(counts)], float).reshape(BITS, BITS) / max(n, 1) if counts else np.zeros((BITS, BITS))
    share = np.diag(both)
    deviation = np.sqrt(share * (1 - share)) + 1e-9
    return np.abs((both - np.outer(share, share)) / np.outer(deviation, deviation))


def group_bits(agreement: np.ndarray, parts: int) -> list[np.ndarray]:
    """Parts of nearly equal size, each grown from a bit by those most correlated with it."""
    free, grouped = np.arange(BITS), []
    for i in range(parts):
        size = BITS * (i + 1) // parts - BITS * i // parts
        part = [int(free[agreement[np.ix_(free, free)].sum(0).argmax()])]
        while len(part) < size:
            rest = np.setdiff1d(free, part)
            part.append(int(rest[agreement[np.ix_(part, rest)].sum(0).argmax()]))
        grouped.append(np.sort(part))
        free = np.setdiff1d(free, part)
    return grouped


def best_parts(n: int, most_bits: int) -> int:
    """The number of parts that is cheapest for n fingerprints with even values."""

    def cost(parts: int) -> float:
        size = BITS // parts
        around = [comb(size, d) for d in range(most_bits + 1)]
        near = np.cumsum(around) * n / 2.0**size
        return float(allocate(np.tile(near, (1, parts, 1)), np.tile(np.cumsum(around), (parts, 1)), most_bits)[1][0])

    return min(range(2, most_bits + 2), key=cost)


def allocate(near: np.ndarray, placings: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest limits of each fingerprint's parts, and their cost.

    ``near`` estimates how many fingerprints are within each limit, from 0, of
    its value in each part; ``placings`` says how many buckets a limit takes.
    """
    n, parts, limits = near.shape
    # A limit of -1 costs nothing; budgets count limits from there.
    costs = np.concatenate([np.zeros((n, parts, 1)), near + PLACING * placings], axis=2)
    budget = most_bits + 1
    best, chosen = np.full((n, budget + 1), np.inf), []
    best[:, 0] = 0
    for part in range(parts):
        options = np.full((n, budget + 1, limits + 1), np.inf)
        for limit in range(limits + 1):
            options[:, limit:, limit] = best[:, : budget + 1 - limit] + costs[:, part, limit, None]
        chosen.append(options.argmin(2))
        best = options.min(2)
    left, result = np.full(n, budget), np.empty((n, parts), np.int64)
    for part in reversed(range(parts)):
        result[:, part] = chosen[part][np.arange(n), left]
        left = left - result[:, part]
    return result - 1, best[:, budget]


def _near_masks(part: np.ndarray, most_bits: int) -> list[np.ndarray]:
    """For each distance, what to flip in a part's value to reach all values at that distance."""
    return [np.array([sum(1 << i for i in flipped) for flipped in combinations(range(len(part)), d)], np.int64) for d in range(most_bits + 1)]


def _value(bits: np.ndarray, part: np.ndarray) -> np.ndarray:
    return bits[:, part].astype(np.int64) @ (1 << np.arange(len(part), dtype=np.int64))


def _pieces(part: np.ndarray) -> list[np.ndarray]:
    return [part] if len(part) <= COUNTED_BITS else [part[: len(part) // 2], part[len(part) // 2 :]]


def _estimates(prints: DataFrame, parts: list[np.ndarray], n: int, most_bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that estimates, for each fingerprint, part and limit, how many others are within it.

    Values of up to 16 bits are counted over all fingerprints. A longer part has
    two pieces, taken as independent.
    """
    pieces = [piece for part in parts for piece in _pieces(part)]

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch.column("print").to_numpy())
            for i, piece in enumerate(pieces):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), i, np.int32)), pa.array(_value(bits, piece))], names=["piece", "value"])

    counted = [np.zeros(1 << len(piece)) for piece in pieces]
    for piece, value, count in prints.mapInArrow(values, "piece int, value bigint").groupBy("piece", "value").count().toLocalIterator():
        counted[piece][value] = count
    around = [_at_distance(counts, most_bits) for counts in counted]

    def estimate(bits: np.ndarray) -> np.ndarray:
        found, i = [], 0
        for part in parts:
            near = around[i][:, _value(bits, pieces[i])]
            i += 1
            if len(_pieces(part)) == 2:
                other = around[i][:, _value(bits, pieces[i])]
                near = np.stack([sum(near[d] * other[to - d] for d in range(to + 1)) / max(n, 1) for to in range(most_bits + 1)])
                i += 1
            found.append(near.cumsum(0).T)
        return np.stack(found, axis=1)

    return estimate


def _at_distance(counts: np.ndarray, most_bits: int) -> np.ndarray:
    """For each distance and value, how many fingerprints have a value at that distance."""
    found = np.zeros((most_bits + 1, len(counts)), np.float32)
    found[0] = counts
    values = np.arange(len(counts))
    for bit in range(len(counts).bit_length() - 1):
        found[1:] += found[:-1, values ^ (1 << bit)]
    return found


def _placer(parts: list[np.ndarray], masks: list[list[np.ndarray]], estimate: Callable, most_bits: int) -> Callable:
    placings = np.array([np.cumsum([len(m) for m in near]) for near in masks])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            bits = _bits(prints)
            limits, _ = allocate(estimate(bits), placings, most_bits)
            for i, part in enumerate(parts):
                value = _value(bits, part)
                for distance, near in enumerate(masks[i]):
                    looking = slice(None) if distance == 0 else limits[:, i] >= distance
                    buckets = (value[looking, None] ^ near).ravel() * len(parts) + i
                    own = np.full(len(buckets), distance == 0)
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(own), pa.array(np.repeat(prints[looking], len(near)))], names=["bucket", "own", "print"])

    return place


def _compare(most_bits: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, ["bucket", "pair"]):
            prints = single(rows.column("print")).to_numpy().view(np.uint64)
            own = single(rows.column("own")).to_numpy(zero_copy_only=False)
            starts = run_starts(rows, ["bucket", "pair"])
            sizes = np.diff(np.append(starts, len(prints)))
            yield from _all_pairs(prints, own, np.repeat(starts + sizes, sizes), np.repeat(sizes <= SMALL, sizes), most_bits)
            for i in np.flatnonzero(sizes > SMALL):
                bucket = slice(starts[i], starts[i] + sizes[i])
                yield from _connected(prints[bucket], own[bucket], most_bits)

    return compare


def _rows_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def _all_pairs(prints: np.ndarray, own: np.ndarray, ends: np.ndarray, small: np.ndarray, most_bits: int) -> Iterator[pa.RecordBatch]:
    """All links within small buckets: each row is compared with the one so many places on."""
    at, step = np.flatnonzero(small), 0
    while len(at):
        step += 1
        at = at[at + step < ends[at]]
        near = (np.bitwise_count(prints[at] ^ prints[at + step]) <= most_bits) & (own[at] | own[at + step])
        if near.any():
            yield _rows_of(prints[at[near]], prints[at[near] + step])


def _connected(prints: np.ndarray, own: np.ndarray, most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect a bucket as all its links would.

    From a fingerprint it goes on to all that are near, and compares only with
    those not yet reached, so thousands of near copies do not give all their
    pairs. Two that both only look around here meet elsewhere.
    """
    prints = np.concatenate([prints[own], prints[~own]])
    owned, rest = int(own.sum()), np.arange(len(prints))
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            at = front.pop()
            others = rest if at < owned else rest[: np.searchsorted(rest, owned)]
            near = np.bitwise_count(prints[others] ^ prints[at]) <= most_bits
            if near.any():
                found = others[near]
                yield _rows_of(np.full(len(found), prints[at]), prints[found])
                front += found.tolist()
                rest = np.concatenate([others[~near], rest[len(others) :]])
