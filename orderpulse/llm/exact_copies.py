"""Exact copies of documents, found by Grace hash partitioning.

Documents are equal when their texts are identical after lower-casing A-Z.
Tasks first fold the copies inside blocks of the input, so that a text which
makes up a large part of the corpus travels once per block, not once per copy.
What is left is dealt by text hash into buckets. Each bucket goes through an
open-addressing hash table, a ``dict`` keyed by the whole content, so that equal
hashes never merge different texts. Records that find the table full are
spilled to the shared working folder and dealt again by other hash bits, until
every bucket has fitted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from orderpulse.llm.blocks import free_name, numbered, parts_for, row_number, single, stored, text_blocks

BLOCK_BYTES = 24 << 20
TABLE_BYTES = 96 << 20
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every input row with its group of equal texts.

    Adds ``keep_id`` (the largest id of the group), ``group_size``, ``kept``
    and ``text_sha256`` (of the normalised text), and replaces input columns of
    these names. Exactly one row of each group is kept: the one with the
    largest id, or any one of several rows with that id. A NULL text counts as
    empty; a NULL id is smaller than every other. Other columns pass unchanged,
    whatever their names. ``docs`` must be a plain scan of stored tables, which
    numbers its rows the same way each time: texts are read again instead of
    being stored. An empty table gives an empty table.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    id_type = docs.schema[id_column].dataType
    texts = docs.select(row_number(docs).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("content"))

    leads = StructType([
        StructField("lead", LongType()), StructField("number", LongType()), StructField("best", LongType()),
        StructField("best_id", id_type), StructField("digest", StringType()), StructField("content", StringType()),
    ])
    groups = _grace(texts.mapInArrow(_leads, leads), StructField("keep_id", id_type), parts_for(docs, table_bytes // 4), table_bytes)
    marks = (
        texts.mapInArrow(_members, "row bigint, lead bigint, text_sha256 string")
        .join(groups, "lead")
        .select("row", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    )
    row = free_name([*docs.columns, *marks.columns], "row_number")
    return numbered(docs, row).join(marks.withColumnRenamed("row", row), row).select(*docs.columns, "keep_id", "group_size", "kept", "text_sha256")


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each content in a block, with the number of its copies there and the best of them."""
    for block, first, digests in _folded(batches):
        rows, ids = block.column("row").to_pylist(), block.column("id").to_pylist()
        number, best = dict.fromkeys(first, 0), {i: i for i in first}
        for i, lead in enumerate(first):
            number[lead] += 1
            if _order(ids[i], i) > _order(ids[best[lead]], best[lead]):
                best[lead] = i
        leads = pa.array(list(number), pa.int64())
        yield pa.RecordBatch.from_pydict({
            "lead": single(block.column("row")).take(leads), "number": pa.array(number.values(), pa.int64()),
            "best": pa.array([rows[i] for i in best.values()], pa.int64()), "best_id": single(block.column("id")).take(pa.array(best.values(), pa.int64())),
            "digest": pa.array([digests[i] for i in number], pa.string()), "content": single(block.column("content")).take(leads),
        })


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the first row of its block that has the same content."""
    for block, first, digests in _folded(batches):
        rows = single(block.column("row"))
        yield pa.RecordBatch.from_pydict({"row": rows, "lead": rows.take(pa.array(first, pa.int64())), "text_sha256": pa.array([digests[i] for i in first], pa.string())})


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int], dict[int, str]]]:
    """Blocks of rows, where in its block each content comes first, and the digests of those."""
    for block in text_blocks(batches, "content", BLOCK_BYTES):
        seen: dict[bytes, int] = {}
        first: list[int] = []
        for i, text in enumerate(single(block.column("content")).cast(pa.binary())):
            first.append(seen.setdefault((text.as_py() or b"").translate(_LOWER), i))
        yield block, first, {i: hashlib.sha256(content).hexdigest() for content, i in seen.items()}


def _order(key, row: int) -> tuple:
    return (key is not None, key if key is not None else 0, row)


def _grace(waiting: DataFrame, keep_id: StructField, parts: int, table_bytes: int) -> DataFrame:
    """The group of every waiting record, by recursive partitioning."""
    schema = StructType([*waiting.schema, keep_id, StructField("keep_row", LongType()), StructField("group_size", LongType()), StructField("spilled", BooleanType())])
    found = None
    for level in range(64):
        dealt = waiting.repartition(parts, F.xxhash64(F.lit(level), "digest"))
        out = stored(dealt.mapInArrow(_hash_table(table_bytes), schema), f"copies-level-{level}")
        groups = out.where(~F.col("spilled")).select("lead", "keep_id", "keep_row", "group_size")
        found = groups if found is None else found.unionByName(groups)
        waiting = out.where("spilled").select(*waiting.columns)
        if waiting.isEmpty():
            return found
    raise RuntimeError("records still spill after 64 levels of partitioning")


def _hash_table(table_bytes: int) -> Callable:
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, int] = {}
        size = 0
        groups: list[list] = []  # best id, best row, number of copies, leads
        kind = None
        for batch in batches:
            kind = batch.schema
            late = []
            columns = [batch.column(n).to_pylist() for n in ("lead", "number", "best", "best_id")]
            contents = batch.column("content").cast(pa.binary())
            for i, (lead, number, best, best_id) in enumerate(zip(*columns, strict=True)):
                content = (contents[i].as_py() or b"").translate(_LOWER)
                at = table.get(content)
                if at is None and table and size + len(content) > table_bytes:
                    late.append(i)
                    continue
                if at is None:
                    at = table[content] = len(groups)
                    groups.append([best_id, best, 0, []])
                    size += len(content) + 200
                group = groups[at]
                if _order(best_id, best) > _order(group[0], group[1]):
                    group[:2] = best_id, best
                group[2] += number
                group[3].append(lead)
            if late:
                yield _with_groups(batch.take(pa.array(late)), [None] * len(late), [None] * len(late), [None] * len(late), True)
        table.clear()
        for at in range(0, len(groups), 4096):
            rows = [(lead, g[0], g[1], g[2]) for g in groups[at : at + 4096] for lead in g[3]]
            leads, ids, keeps, sizes = (list(x) for x in zip(*rows, strict=True))
            known = {"lead": pa.array(leads, pa.int64())}
            blank = pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(len(rows), f.type)) for f in kind], schema=kind)
            yield _with_groups(blank, ids, keeps, sizes, False)

    return resolve


def _with_groups(batch: pa.RecordBatch, ids: list, keeps: list, sizes: list, spilled: bool) -> pa.RecordBatch:
    added = [pa.array(ids, batch.schema.field("best_id").type), pa.array(keeps, pa.int64()), pa.array(sizes, pa.int64()), pa.array([spilled] * batch.num_rows)]
    return pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "keep_id", "keep_row", "group_size", "spilled"])
