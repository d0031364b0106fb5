"""Near copies of documents, found by a chosen-path set similarity join.

A document is its set of word shingles. In each of several independent trees,
every node picks one of the minwise tokens and sends each document down the
branch of that token, so similar documents tend to stay together. The node
alone decides which token it picks, so a document finds its leaf without seeing
others. Leaves are small; their documents are compared exhaustively, first by a
sketch of the minwise tokens. Documents that the sketches connect meet once more
with their whole texts, where links are confirmed on the full sets.

Texts with equal sets are one entry from the start, and within a group only
what is not yet connected is compared, so groups of thousands of copies do not
cost all their pairs. A group that is too large for one place is compared in
blocks first; then whatever is not connected to most of the group meets all of
it, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import row_number, single, stored, text_blocks
from orderpulse.llm.components import components
from orderpulse.llm.words import WHITE_SPACE, mix, split_words, window_hashes

BLOCK_BYTES = 8 << 20
TOKENS = 128
DEPTH = 3
#: Trees: two sets of similarity 0.8 part in all of them once in two million times.
TREES = 20
#: Equal 4-bit tokens of two sketches; sets of similarity 0.8 have 104 on average, with a deviation of 4.4.
LEAST_EQUAL = 85
#: Documents in a block, and bytes of what is compared; larger groups are compared block by block.
MOST_TOGETHER = 20_000
MOST_BYTES = 32 << 20
#: A block has one pivot in so many documents; pivots are in all blocks of their group, to connect them.
PIVOT_STEP = 16

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mark_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked when at least ``percent`` of the distinct word
    shingles of both are common to them; a group is what links connect. Words
    are lower-cased (A-Z). A text with fewer words than a shingle is one
    shingle; one without words, or NULL, has none and stays alone.

    Columns: ``row`` (a number for each row of the scan), the id,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept``, true for exactly one row of each group: the one with that id, or
    the first of several. NULL ids count as larger than all others. Other
    columns are ignored. ``docs`` must be a plain scan of stored tables, which
    numbers its rows the same way each time. An empty table gives an empty one.
    """
    rows = docs.select(row_number(docs).alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        rows.mapInArrow(_sketch(shingle), f"row bigint, doc_id {id_type}, n_shingles bigint, n_bytes bigint, set_id binary, sketch binary, leaves array<bigint>"), "sketches"
    )
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("row"), F.max("n_bytes").alias("n_bytes"), F.first("sketch").alias("sketch"), F.first("leaves").alias("leaves")), "sets")
    near = components(_sketch_links(sets))

    clusters = near.union(near.select("root", "root").distinct()).withColumnsRenamed({"node": "set_id", "root": "group"})
    with_text = lambda dealt: dealt.join(sets.select("set_id", "row"), "set_id").join(rows.select("row", "text"), "row")
    placed = clusters.join(sets.select("set_id", "n_bytes"), "set_id")
    groups = components(_links_within(placed, with_text, _similar_sets(shingle, percent)))

    marked = sketches.select("row", "doc_id", "n_shingles", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("row").cast("string").cast("binary"))
    marked = marked.withColumn("group", F.coalesce(alone, "root", "set_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    return (
        marked.join(marked.groupBy("group").agg(first), "group")
        .select("row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
        .withColumnRenamed("doc_id", id_column)
    )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    words = split_words(texts, WHITE_SPACE, lower=True)
    hashes, _ = window_hashes(words.hashes, words.bounds, size)
    short = (words.counts > 0) & (words.counts < size)
    sets = []
    for first, last, is_short in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), short.tolist(), strict=True):
        if is_short:
            alone = words.hashes[first:last]
            sets.append(window_hashes(alone, np.array([0, len(alone)]), len(alone))[0][:1] ^ np.uint64(last - first))
        else:
            sets.append(np.unique(hashes[first : max(first, last - size + 1)]))
    return sets


def _sketch(shingle: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(single(block.column("text")), shingle)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            flat = np.concatenate([sets[i] for i in some]) if len(some) else np.zeros(0, np.uint64)
            firsts = np.cumsum(sizes[some]) - sizes[some]
            set_ids, packed, leaves = np.zeros((len(sets), 2), np.uint64), np.zeros((len(sets), TOKENS // 2), np.uint8), np.zeros((len(sets), TREES), np.int64)
            if len(some):
                set_ids[some, 0] = np.add.reduceat(flat, firsts)
                set_ids[some, 1] = np.add.reduceat(mix(flat), firsts)
                tokens = np.stack([mix(np.minimum.reduceat(flat * factor, firsts)) for factor in _FACTORS], axis=1)
                low = (tokens & np.uint64(15)).astype(np.uint8)
                packed[some] = low[:, ::2] | low[:, 1::2] << 4
                leaves[some] = _leaves(tokens)
            yield pa.RecordBatch.from_pydict({
                "row": single(block.column("row")), "doc_id": single(block.column("doc_id")), "n_shingles": pa.array(sizes.astype(np.int64)),
                "n_bytes": pc.binary_length(single(block.column("text"))).cast(pa.int64()),
                "set_id": pa.array([x.tobytes() for x in set_ids], pa.binary()), "sketch": pa.array([x.tobytes() for x in packed], pa.binary()),
                "leaves": pa.ListArray.from_arrays(pa.array(np.arange(0, leaves.size + 1, TREES, dtype=np.int32)), pa.array(leaves.ravel())),
            })

    return sketch


def _leaves(tokens: np.ndarray) -> np.ndarray:
    """The leaf that each document reaches in each tree."""
    nodes = mix(np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(tokens), 1)))
    for _ in range(DEPTH):
        chosen = np.take_along_axis(tokens, (nodes % np.uint64(TOKENS)).astype(np.int64), axis=1)
        nodes = mix(nodes * np.uint64(3) + chosen)
    return nodes.view(np.int64)


def _sketch_links(sets: DataFrame) -> DataFrame:
    """Links between sets that share a leaf and have similar sketches."""
    placed = sets.select(F.explode("leaves").alias("group"), "set_id", F.lit(TOKENS // 2).cast("bigint").alias("n_bytes"))
    return _links_within(placed, lambda dealt: dealt.join(sets.select("set_id", "sketch"), "set_id"), _similar_sketches)


def _links_within(placed: DataFrame, with_content: Callable, links_of: Callable) -> DataFrame:
    """Links that connect all similar sets of each group, whatever its size.

    ``placed`` has the sets of each group and their bytes; ``with_content`` adds
    what is compared. Sets in different blocks of a large group are connected
    through pivots, which are in every block. Two sets that are still apart are
    not both in the group's largest part, so all sets outside that part meet
    the whole group.
    """
    sizes = stored(placed.groupBy("group").agg(F.count("*").alias("count"), _blocks().alias("blocks")).where("count > 1").drop("count"), "sizes")
    grouped = placed.join(sizes, "group")
    block = F.pmod(F.xxhash64("group", "set_id"), F.col("blocks"))
    is_pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_id", "group"), F.col("blocks") * PIVOT_STEP) == 0)
    blocks = F.when(is_pivot, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array(block))
    first = grouped.select("group", F.lit(0).cast("bigint").alias("part"), F.explode(blocks).alias("block"), "set_id")
    links = stored(_compared(with_content(first), links_of), "near-links")
    if sizes.where("blocks > 1").isEmpty():
        return links

    roots = components(links).withColumnRenamed("node", "set_id")
    large = stored(grouped.where("blocks > 1").join(roots, "set_id", "left").select("group", "set_id", "n_bytes", "blocks", block.alias("block"), F.coalesce("root", "set_id").alias("root")), "large")
    main = large.groupBy("group", "root").count().groupBy("group").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    apart = large.join(main, "group").where("root <> main")
    parts = apart.groupBy("group").agg(_blocks().alias("parts"))
    part = F.pmod(F.xxhash64("set_id", "group"), F.col("parts"))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(number) - 1))
    outside = apart.join(parts, "group").select("group", part.alias("part"), each("blocks").alias("block"), "set_id")
    whole = large.join(parts, "group").select("group", each("parts").alias("part"), "block", "set_id")
    return links.union(_compared(with_content(outside.union(whole).distinct()), links_of))


def _blocks() -> Column:
    """Number of blocks for the sets of a group."""
    return F.ceil(F.greatest(F.count("*") / MOST_TOGETHER, F.sum("n_bytes") / MOST_BYTES))


def _compared(dealt: DataFrame, links_of: Callable) -> DataFrame:
    """Links between the sets that are in the same block."""
    keys = ["group", "part", "block"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "set_id").mapInArrow(_by_group(keys, links_of), "a binary, b binary").distinct()


def _by_group(keys: list[str], links_of: Callable) -> Callable:
    """Apply a function to runs of rows with equal keys, many runs at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            firsts = _run_starts(batch, keys)
            same = last == [batch.column(k)[0].as_py() for k in keys]
            last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
            if held and not same:
                yield from _links(held, keys, links_of)
                held = []
            if firsts[-1]:
                held.append(batch.slice(0, firsts[-1]))
                yield from _links(held, keys, links_of)
                held = []
            held.append(batch.slice(firsts[-1]))
        if held:
            yield from _links(held, keys, links_of)

    return each


def _run_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    fresh = np.zeros(rows.num_rows, bool)
    fresh[0] = True
    for key in keys:
        column = rows.column(key)
        column = single(column) if isinstance(column, pa.ChunkedArray) else column
        codes = column.dictionary_encode().indices.to_numpy()
        fresh[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(fresh)


def _links(held: list[pa.RecordBatch], keys: list[str], links_of: Callable) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held).combine_chunks()
    a, b = links_of(rows, _run_starts(rows, keys))
    if len(a):
        ids = single(rows.column("set_id"))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])


def _similar_sketches(rows: pa.Table, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.frombuffer(b"".join(x.as_py() for x in rows.column("sketch")), np.uint8).reshape(-1, TOKENS // 2)
    tokens = np.empty((len(packed), TOKENS), np.uint8)
    tokens[:, ::2], tokens[:, 1::2] = packed & 15, packed >> 4
    sizes = np.diff(np.append(firsts, len(tokens)))
    leader = np.repeat(firsts, sizes)
    near = np.concatenate([(tokens[i : i + 8192] == tokens[leader[i : i + 8192]]).sum(1) >= LEAST_EQUAL for i in range(0, len(tokens), 8192)])
    a, b = [np.flatnonzero(near & (leader != np.arange(len(tokens))))], []
    b.append(leader[a[0]])
    for group in np.flatnonzero(np.logical_and.reduceat(near, firsts) == 0):
        first = firsts[group]
        for x, y in connect(int(sizes[group]), _SketchComparison(tokens[first : first + sizes[group]])):
            a.append(first + x)
            b.append(np.full(len(x), first + y))
    return np.concatenate(a), np.concatenate(b)


def connect(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect everything that is connected among n entries.

    Goes out from one entry to all that are similar, then on from those, and
    compares only with entries that no group has reached yet.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            at = front.pop()
            found = similar(at, rest)
            if found.any():
                yield rest[found], at
                front += rest[found].tolist()
                rest = rest[~found]


def _similar_sets(shingle: int, percent: int) -> Callable:
    def similar_sets(rows: pa.Table, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in zip(firsts.tolist(), [*firsts[1:].tolist(), rows.num_rows], strict=True):
            if last - first < 2:
                continue
            sets = [s for texts in rows.column("text").slice(first, last - first).chunks for s in shingle_sets(texts, shingle)]
            for x, y in connect(len(sets), _SetComparison(sets, percent)):
                a.append(first + x)
                b.append(np.full(len(x), first + y))
        return np.concatenate(a), np.concatenate(b)

    return similar_sets


class _SketchComparison:
    """Compares one sketch with many; each bit of the tokens is in a plane of its own, 64 tokens a number."""

    def __init__(self, tokens: np.ndarray):
        self.planes = np.concatenate([np.packbits(tokens >> bit & 1, axis=1).view(np.uint64).T for bit in range(4)])
        self.rest, self.others = np.arange(len(tokens)), self.planes

    def __call__(self, at: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) == len(self.rest) - 1 and rest[0] == self.rest[1]:
            self.others = self.others[:, 1:]
        elif len(rest) != len(self.rest):
            self.others = self.planes[:, rest]
        self.rest = rest
        half = TOKENS // 64
        other = self.others[:half] ^ self.planes[:half, at, None]
        for first in range(half, 4 * half, half):
            other |= self.others[first : first + half] ^ self.planes[first : first + half, at, None]
        return np.bitwise_count(other).sum(0, dtype=np.uint8) <= TOKENS - LEAST_EQUAL


class _SetComparison:
    """Compares one set with many; shingles are numbered so that a lookup table tells common ones."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.numbers = numbers.astype(np.int32)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.marked = np.zeros(len(distinct), bool)
        self.rest, self.flat, self.starts = None, None, None

    def __call__(self, at: int, rest: np.ndarray) -> np.ndarray:
        own = self.numbers[self.firsts[at] : self.firsts[at] + self.sizes[at]]
        if self.rest is None or len(rest) != len(self.rest):
            sizes = self.sizes[rest]
            self.starts = np.cumsum(sizes) - sizes
            self.flat = self.numbers[np.repeat(self.firsts[rest] - self.starts, sizes) + np.arange(sizes.sum())]
            self.rest = rest
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.flat], self.starts, dtype=np.int64)
        self.marked[own] = False
        return 100 * common >= self.percent * (self.sizes[rest] + len(own) - common)
