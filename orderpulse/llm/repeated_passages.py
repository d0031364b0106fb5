"""Removal of passages that an earlier document already has.

A passage counts from ``window`` consecutive words on. Comparing every window
of a corpus would move more data than the corpus itself. Instead, anchors,
which are shorter windows, are hashed only at the positions of a difference
cover: two copies of a passage, wherever they begin, share at least one anchor
at a cover position of both. Anchors of more than one place are then extended:
only the full windows around them are compared across the corpus.

Documents travel once, in chunks. Hashes travel in sorted blocks, one from each
chunk to each range of hash values, and only the answers travel back. A passage
that is everywhere adds one hash a chunk, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import row_number, single
from orderpulse.llm.words import Words, split_words

CHUNK_ROWS = 1000
RANGE_BYTES = 64 << 20
#: Perfect difference sets: each difference modulo the period occurs.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Each document without the passages that a document with a smaller id has.

    Words are what white space separates. A word goes if any ``window``
    consecutive words around it also stand in a document with a smaller id;
    this is judged on the texts as given. Columns: the id, ``n_words``,
    ``n_removed`` and ``text``, the remaining words joined by one space. Ids
    are integers; NULL is smaller than every other, and rows with the same id
    never remove each other's words. NULL and empty texts have no words. Other
    columns are ignored. An empty table gives an empty table.
    """
    size = docs.agg(F.sum(F.octet_length(text_column)).alias("n")).first()["n"] or 0
    bits = max(4, (size // RANGE_BYTES).bit_length())
    row = row_number(docs)
    chunks = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(text_column).alias("text"),
        (row - F.pmod(row, F.lit(CHUNK_ROWS))).alias("chunk"),
    ).groupBy("chunk")
    anchors = chunks.applyInArrow(_anchors(window, bits), "chunk bigint, part bigint, hashes binary")
    shared = anchors.groupBy("part").applyInArrow(_in_several_chunks, "chunk bigint, hashes binary")
    windows = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(_windows_around(window, bits), "chunk bigint, part bigint, hashes binary, ids binary")
    taken = windows.groupBy("part").applyInArrow(_with_smaller_id, "chunk bigint, hashes binary")
    kept = chunks.cogroup(taken.groupBy("chunk")).applyInArrow(_without(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
    return kept.withColumnRenamed("doc_id", id_column)


def cover_of(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, positions and anchor length for windows of a size.

    Within any ``period`` shifts two copies meet at cover positions of both,
    and an anchor from there still ends inside the window.
    """
    period = max(p for p in COVERS if window - p + 1 >= (window + 1) // 2)
    return period, COVERS[period], window - period + 1


def _cover_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchor-sized windows, and which of them are at cover positions."""
    period, positions, size = cover_of(window)
    hashes, whole = words.windows(size)
    at_cover = np.zeros(period, bool)
    at_cover[list(positions)] = True
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], words.counts)
    return hashes, whole & at_cover[place % period]


def _dealt(chunk: int, bits: int, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
    """Sorted hashes in one row for each range of values that has any."""
    parts = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    firsts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else np.zeros(0, np.int64)
    columns = {"chunk": pa.array(np.full(len(firsts), chunk)), "part": pa.array(parts[firsts])}
    return pa.table(columns | {k: _packed(v, firsts) for k, v in {"hashes": hashes, **more}.items()})


def _packed(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Runs of 64-bit values, from each of ``firsts`` to the next, as binary values."""
    offsets = np.append(firsts, len(values)).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All 64-bit values of a binary column, and how many each row has."""
    values = [x.as_py() for x in column]
    return np.frombuffer(b"".join(values), kind), np.array([len(x) // 8 for x in values], np.int64)


def _anchors(window: int, bits: int) -> Callable:
    def anchors(docs: pa.Table) -> pa.Table:
        hashes, used = _cover_anchors(split_words(single(docs.column("text"))), window)
        return _dealt(docs.column("chunk")[0].as_py(), bits, np.unique(hashes[used]))

    return anchors


def _in_several_chunks(part: pa.Table) -> pa.Table:
    """For each chunk, its hashes that another chunk has too."""
    hashes, counts = _unpacked(part.column("hashes"))
    _, which, number = np.unique(hashes, return_inverse=True, return_counts=True)
    return _answers(part, hashes, counts, number[which] > 1)


def _with_smaller_id(part: pa.Table) -> pa.Table:
    """For each chunk, its window hashes that a smaller id of another chunk has."""
    hashes, counts = _unpacked(part.column("hashes"))
    ids, _ = _unpacked(part.column("ids"), np.int64)
    order = np.argsort(hashes, kind="stable")
    return _answers(part, hashes, counts, _least(hashes, ids, order) < ids)


def _least(hashes: np.ndarray, ids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the smallest id that has the same hash."""
    least = np.empty_like(ids)
    if len(ids):
        ordered = hashes[order]
        firsts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        least[order] = np.repeat(np.minimum.reduceat(ids[order], firsts), np.diff(np.append(firsts, len(ids))))
    return least


def _answers(part: pa.Table, hashes: np.ndarray, counts: np.ndarray, said: np.ndarray) -> pa.Table:
    owner = np.repeat(np.arange(len(counts)), counts)[said]
    some, firsts = np.unique(owner, return_index=True)
    return pa.table({"chunk": single(part.column("chunk")).take(pa.array(some)) if len(some) else pa.array([], pa.int64()), "hashes": _packed(hashes[said], firsts)})


def _ids(docs: pa.Table, words: Words) -> np.ndarray:
    """The id of each word's document; NULL is the smallest number."""
    ids = single(docs.column("doc_id")).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return np.repeat(ids, words.counts)


def _around(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Places from ``before`` ahead of a mark to ``after`` behind it."""
    steps = np.zeros(len(marks) + 1, np.int64)
    places = np.flatnonzero(marks)
    np.add.at(steps, np.maximum(places - before, 0), 1)
    np.add.at(steps, np.minimum(places + after + 1, len(marks)), -1)
    return np.cumsum(steps[:-1]) > 0


def _windows_around(window: int, bits: int) -> Callable:
    def windows(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known, _ = _unpacked(shared.column("hashes"))
        if not len(known) or not docs.num_rows:
            return _dealt(0, bits, np.zeros(0, np.uint64), ids=np.zeros(0, np.int64))
        words = split_words(single(docs.column("text")))
        anchors, used = _cover_anchors(words, window)
        used[used] = np.isin(anchors[used], known)
        hashes, whole = words.windows(window)
        near = whole & _around(used, cover_of(window)[0] - 1, 0)
        hashes, ids = hashes[near], _ids(docs, words)[near]
        distinct, firsts = np.unique(hashes, return_index=True)
        least = _least(hashes, ids, np.argsort(hashes, kind="stable"))
        return _dealt(docs.column("chunk")[0].as_py(), bits, distinct, ids=least[firsts])

    return windows


def _without(window: int) -> Callable:
    def without(docs: pa.Table, taken: pa.Table) -> pa.Table:
        words = split_words(single(docs.column("text")))
        hashes, whole = words.windows(window)
        hashes, ids = hashes[whole], _ids(docs, words)[whole]
        repeated = np.zeros(len(whole), bool)
        repeated[whole] = _least(hashes, ids, np.argsort(hashes, kind="stable")) < ids
        known, _ = _unpacked(taken.column("hashes"))
        if len(known):
            repeated[whole] |= np.isin(hashes, known)
        gone = _around(repeated, 0, window - 1)
        removed = np.add.reduceat(np.append(gone, False), words.bounds[:-1], dtype=np.int64) * (words.counts > 0) if docs.num_rows else np.zeros(0, np.int64)
        texts = []
        for text, first, last, less in zip(single(docs.column("text")).cast(pa.binary()), words.bounds[:-1], words.bounds[1:], removed, strict=True):
            kept = (text.as_py() or b"").split()
            if less:
                kept = [word for word, out in zip(kept, gone[first:last].tolist(), strict=True) if not out]
            texts.append(b" ".join(kept))
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(words.counts), "n_removed": pa.array(removed), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return without
