"""A prefix trie of conversations: which beginnings they share, and what sharing saves.

Each conversation is a path: one fixed-length piece for each turn, made of a
digest of the turn and its number of words. Sorted paths with a common beginning
are neighbours, so the common prefix lengths of neighbours hold the whole trie.
Union-find joins neighbours in descending order of these lengths, and every
merge makes a branching node. Partitions do this on their own. What may go on
in the next partition lies along their first and last paths; everything that
hangs from there is contracted to sums, and these small forests are merged over
the boundaries in the same way until one is left.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import parts_for, runs, stored

#: A turn in a path: 16 bytes of digest and 8 of its number of words.
PIECE = 24
PATH_BYTES = 16 << 20
#: Contracted forests that one task merges.
TOGETHER = 64
WORD = r"[^\x20\x09-\x0D]+"

NODES = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, node_id binary"
_GROWN = f"{NODES}, parent_id binary, path binary, group bigint"


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The ``conv_id`` and ``path`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in the
    order of ``turn``, NULL first, then of role and of a digest of the text. NULL
    roles and texts are empty ones, and repeated rows are repeated turns. Rows
    without ``conv_id`` are ignored. ``everyone`` may add ids of conversations
    that have no turns. A conversation's pieces are held together in one row,
    24 bytes for each turn; its texts are not.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary"))
    piece = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("bigint")), 16, "0"))
    placed = turns.select("conv_id", F.struct("turn", role.alias("role"), piece.alias("piece")).alias("at"))
    if everyone is not None:
        placed = placed.union(everyone.select("conv_id", F.lit(None).cast(placed.schema["at"].dataType)))
    pieces = F.transform(F.sort_array(F.collect_list("at")), lambda t: t["piece"])
    return placed.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(pieces, "")).alias("path"))


def node_of(path: Column) -> Column:
    """The ``node_id`` of the node where a path ends."""
    return F.unhex(F.md5(path))


def grow_trie(paths: DataFrame, path_bytes: int = PATH_BYTES) -> DataFrame:
    """All nodes of the trie of some ``paths``, which have a ``conv_id`` and a ``path``.

    A node stands for a beginning that some conversation has: ``depth`` turns,
    from the root with none. Its members are the conversations that begin so,
    and ``conv_id`` is the smallest. ``saved_tokens`` is the number of words
    that need not be repeated in its subtree when each node is kept once, and
    ``n_leaves`` counts the nodes without children there. ``node_id`` is set at
    least where a conversation ends. No conversations give no nodes.
    """
    ends = paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    zero = F.lit(0).cast("bigint")
    items = stored(ends.select(zero.alias("group"), "path", "n_convs", "conv_id", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens")), "paths")
    ranged = items.repartitionByRange(parts_for(items, path_bytes), "path").sortWithinPartitions("path")
    grown = [stored(ranged.mapInArrow(_grow(first=True, last=False), _GROWN), "trie")]
    while True:
        waiting = grown[-1].where("path is not null").select(items.columns)
        last = (waiting.agg(F.max("group")).first()[0] or 0) == 0
        merged = waiting.repartition("group").sortWithinPartitions("group", "path").mapInArrow(_grow(first=False, last=last), _GROWN)
        grown.append(stored(merged, "trie"))
        if last:
            break
    nodes = reduce(DataFrame.union, grown).where("path is null")
    # Parents on the first or last path of a partition became known in a later merge.
    late = reduce(DataFrame.union, grown[1:]).where("path is null and node_id is not null")
    parents = late.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("late_parent"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    found = nodes.where("parent_id is not null").join(parents, "parent_id").withColumn("parent_conv_id", F.col("late_parent"))
    return nodes.where("parent_id is null").select(*columns).union(found.select(*columns))


def _grow(first: bool, last: bool) -> Callable:
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["group"]):
            group = TaskContext.get().partitionId() if first else rows.column("group")[0].as_py()
            yield from _Forest(rows, last).grown(group // TOGETHER).to_batches(max_chunksize=1 << 16)

    return grow


def _common(a: bytes, b: bytes) -> int:
    """The number of pieces with which both paths begin."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // PIECE
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // PIECE


class _Forest:
    """The trie of some sorted paths, each with the sums of what already hangs from it.

    Unless these are the last, nodes on the first and last path stay open: they
    are given out with their own sums to be merged with those of other groups.
    """

    def __init__(self, rows: pa.Table, last: bool):
        self.last = last
        self.paths: list[bytes] = []
        self.depth, self.n, self.least, self.children, self.leaves, self.saved = (array("q") for _ in range(6))
        self.example, self.is_open = array("q"), bytearray()
        values = [rows.column(c).to_pylist() for c in ("path", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")]
        for path, n, least, children, leaves, saved in zip(*values, strict=True):
            if self.paths and self.paths[-1] == path:
                self._add(len(self.paths) - 1, n, least, children, leaves, saved)
            else:
                self.paths.append(path)
                self._add(self._node(len(path) // PIECE, len(self.paths) - 1), n, least, children, leaves, saved)
        self.columns = [array("q") for _ in range(7)]
        self.ids: dict[int, bytes] = {}
        self.parents: list[tuple[int, int]] = []
        self.open_rows: list[int] = []

    def _node(self, depth: int, example: int) -> int:
        for column, value in ((self.depth, depth), (self.n, 0), (self.least, (1 << 63) - 1), (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.example, example)):
            column.append(value)
        self.is_open.append(0)
        return len(self.depth) - 1

    def _add(self, node: int, n: int, least: int, children: int, leaves: int, saved: int) -> None:
        self.n[node] += n
        self.least[node] = min(self.least[node], least)
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved

    def grown(self, group: int) -> pa.Table:
        size = len(self.paths)
        shared = [_common(self.paths[i], self.paths[i + 1]) for i in range(size - 1)]
        leader, top = list(range(size)), list(range(size))
        ends = list(range(size))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        # Sorting is stable, so of equal depths the left edge comes first and the
        # right side of an edge never has a node at that depth yet.
        for i in sorted(range(size - 1), key=shared.__getitem__, reverse=True):
            left, right = find(i), find(i + 1)
            node = top[left]
            if self.depth[node] > shared[i]:
                node = self._node(shared[i], i)
                self._hang(top[left], node, left == 0)
            self._hang(top[right], node, ends[right] == size - 1)
            leader[right], ends[left], top[left] = left, ends[right], node
        self._hang(top[find(0)], None, True)
        return self._rows(group)

    def _hang(self, node: int, parent: int | None, at_edge: bool) -> None:
        """Finish a node and those between it and its parent, or leave it open."""
        if at_edge and not self.last:
            self.is_open[node] = 1
            if self.n[node]:
                self.open_rows.append(node)
            return
        depth, above = self.depth[node], -1 if parent is None else self.depth[parent]
        n, least, children, saved = self.n[node], self.least[node], self.children[node], self.saved[node]
        leaves = self.leaves[node] if children else 1
        path = self.paths[self.example[node]]
        if node < len(self.paths):
            self.ids[len(self.columns[0])] = hashlib.md5(path[: depth * PIECE]).digest()
        for d in range(depth, above, -1):
            saved += (n - 1) * int.from_bytes(path[d * PIECE - 8 : d * PIECE]) if d else 0
            for column, value in zip(self.columns, (d, least, least, n, children, leaves, saved), strict=True):
                column.append(value)
            children = 1
        self.parents.append((len(self.columns[0]) - 1, -1 if parent is None else parent))
        if parent is not None:
            self._add(parent, n, least, 1, leaves, saved)

    def _rows(self, group: int) -> pa.Table:
        size = len(self.columns[0])
        parent_conv, unknown = self.columns[2], np.zeros(size, bool)
        late: dict[int, bytes] = {}
        known: dict[int, bytes] = {}
        for row, parent in self.parents:
            if parent >= 0 and not self.is_open[parent]:
                parent_conv[row] = self.least[parent]
                continue
            unknown[row] = True
            if parent >= 0:
                if parent not in known:
                    known[parent] = hashlib.md5(self.paths[self.example[parent]][: self.depth[parent] * PIECE]).digest()
                late[row] = known[parent]
        numbers = [pa.array(np.frombuffer(c, np.int64), mask=unknown if i == 2 else None) for i, c in enumerate(self.columns)]
        ids, parents = (pa.array([found.get(i) for i in range(size)], pa.binary()) for found in (self.ids, late))
        names = [c.split()[0] for c in _GROWN.split(", ")]
        done = pa.Table.from_arrays([*numbers, ids, parents, pa.nulls(size, pa.binary()), pa.nulls(size, pa.int64())], names=names)
        rows = self.open_rows
        own = [pa.array([column[i] for i in rows], pa.int64()) for column in (self.depth, self.least, self.n, self.children, self.leaves, self.saved)]
        none = pa.nulls(len(rows), pa.binary())
        paths = pa.array([self.paths[self.example[i]][: self.depth[i] * PIECE] for i in rows], pa.binary())
        waiting = [own[0], own[1], pa.nulls(len(rows), pa.int64()), *own[2:], none, none, paths, pa.array([group] * len(rows), pa.int64())]
        return pa.concat_tables([done, pa.Table.from_arrays(waiting, names=names)])
