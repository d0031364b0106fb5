"""Packing of tokenised documents into sequences of a fixed length.

Each document is cut into pieces: full sequences, and one rest. The rests are
packed by their lengths alone: a histogram of at most ``length`` counts goes to
the driver, where lengths are placed longest first into the pack with the most
room left, for whole groups of equal packs at once. The resulting patterns are
joined back to the pieces by each piece's rank among those of its length: its
place in the task that cut it, after the pieces of the tasks before.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.blocks import single, stored, text_blocks
from orderpulse.llm.words import span_hashes, text_bytes

#: A token of its own, whose id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
BLOCK_BYTES = 8 << 20
CACHED_WORDS = 400_000
#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of white space other than the blank, in UTF-8. A blank before
#: one of them may belong to a longer run, so no text is cut there.
SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text", length: int = 1024, end_token: int = 0) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``length`` tokens.

    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. A document is its tokens
    and then ``end_token``; a NULL or empty text is that token alone. Documents
    with a NULL or repeated id are packed like all others. Pieces of one
    sequence lie in it without gaps. An empty table gives an empty table.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task int, place bigint"
    pieces = stored(source.mapInArrow(_cut(ranks_file, length, end_token), schema), "pieces")
    return _placed(pieces, length).withColumnRenamed("doc_id", id_column)


def _placed(pieces: DataFrame, length: int) -> DataFrame:
    """Give every piece a sequence and an offset."""
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(spark, pack_lengths(histogram, length))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("place") + F.col("base"))
    return ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    ).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), F.col("slot_offset").alias("offset"))


def pack_lengths(histogram: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Shortest-pack-first packing: how many packs hold which lengths.

    Lengths are placed longest first. A length goes to the packs that are
    filled least; a group of equal packs takes it at once, and is split if
    there are more packs than pieces. Only when no pack has room are new ones
    opened, each with as many pieces of the length as it holds.
    """
    open_packs: dict[int, list[list]] = defaultdict(list)  # room left: [number, lengths]
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= size), default=0)
            if not room:
                each = min(length // size, left)
                number = left // each
                open_packs[length - each * size].append([number, (size,) * each])
                left -= number * each
                continue
            number, lengths = open_packs[room].pop()
            used = min(number, left)
            if used < number:
                open_packs[room].append([number - used, lengths])
            open_packs[room - size].append([used, (*lengths, size)])
            left -= used
    return [(number, lengths) for packs in open_packs.values() for number, lengths in packs]


def _slots(spark: SparkSession, patterns: list[tuple[int, tuple[int, ...]]]) -> DataFrame:
    """For each place in a pattern: which ranks of its length it takes, and where they go."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for number, lengths in patterns:
        offset = 0
        for size in lengths:
            rows.append((size, ranks[size], ranks[size] + number, sequence, offset))
            ranks[size] += number
            offset += size
        sequence += number
    return spark.createDataFrame(rows, "slot_length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, slot_offset bigint")


@cache
def _encoder(ranks_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(ranks_file)


def _cut(ranks_file: str, length: int, end_token: int) -> Callable:
    """Tokenise texts and cut them into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(ranks_file), TaskContext.get().partitionId()
        places = [0] * (length + 1)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            rows: list[tuple[int, ...]] = []
            for i, tokens in enumerate(encoder.encode(single(block.column("text")), end_token)):
                for start in range(0, len(tokens), length):
                    piece = tokens[start : start + length]
                    rows.append((i, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens), places[len(piece)]))
                    places[len(piece)] += 1
            which, *numbers, place = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
            columns = [block.column("doc_id").take(which), *numbers, pa.array([task] * len(rows), pa.int32()), place]
            yield from pa.table(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"]).to_batches()

    return cut


@cache
def byte_pair_encoding(ranks_file: str):
    """The byte-level vocabulary of a rank file: base64 tokens and their ids."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class WordEncoder:
    """Token ids of whole texts; a word that comes again is not encoded again.

    Texts are cut before blanks, where the vocabulary's split pattern always
    begins a new part, so the ids equal those of the uncut text. Texts that hold
    the vocabulary's own end mark, which is one token, are encoded whole.
    """

    def __init__(self, ranks_file: str):
        self.encoding = byte_pair_encoding(ranks_file)
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array, end_token: int) -> Iterator[np.ndarray]:
        """The ids of each text in turn, with the end token."""
        body, bounds = text_bytes(texts)
        cut = np.zeros(len(body) + 1, bool)
        follows = np.ones(256, bool)
        follows[list(SPACE_LEADS)] = False
        cut[:-2] = (body[:-1] == 0x20) & follows[body[1:]]
        cut[bounds[1:] - 1] = False  # what follows there is another text
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        distinct, where, which = np.unique(span_hashes(body, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = []
        for word, at in zip(distinct.tolist(), where.tolist(), strict=True):
            found = self.known.get(word)
            if found is None:
                text = body[starts[at] : ends[at]].tobytes().decode()
                found = self.known[word] = array("I", self.encoding.encode_ordinary(text)).tobytes()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        firsts = np.cumsum(sizes) - sizes
        of_text = np.searchsorted(starts, bounds)
        marked = pc.fill_null(pc.match_substring(texts, END_OF_TEXT), False).to_pylist()
        for i, (first, last) in enumerate(zip(of_text[:-1], of_text[1:], strict=True)):
            if marked[i]:
                yield np.array([*self.encoding.encode(texts[i].as_py(), allowed_special="all"), end_token], np.uint32)
                continue
            words = which[first:last]
            each = sizes[words]
            total = int(each.sum())
            tokens = np.full(total + 1, end_token, np.uint32)
            tokens[:total] = flat[np.repeat(firsts[words] - np.cumsum(each) + each, each) + np.arange(total)]
            yield tokens
