"""Arrow batches gathered to blocks of bounded size, for functions that run in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.session import new_work_dir


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.Table]:
    """Join batches to tables of about ``most_bytes`` of text, one text at least."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        at = 0
        ends = _text_ends(batch.column(column))
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = at + 1
            while to < batch.num_rows and size + ends[to] - before <= most_bytes:
                to += 1
            held.append(batch.slice(at, to - at))
            size += ends[to - 1] - before
            at = to
            if size >= most_bytes or at < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _text_ends(column: pa.Array) -> list[int]:
    return pc.cumulative_sum(pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())).to_pylist()


def single(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """The one array of a column of a combined table."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches joined or cut so that rows with equal keys are never apart."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and last != [batch.column(k)[0].as_py() for k in keys]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        cut = int(run_starts(batch, keys)[-1])
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys in sorted batches."""
    for rows in whole_runs(batches, keys):
        bounds = [*run_starts(rows, keys).tolist(), rows.num_rows]
        for at, to in zip(bounds[:-1], bounds[1:], strict=True):
            yield rows.slice(at, to - at)


def run_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Where runs of rows with equal keys begin; there must be rows."""
    fresh = np.zeros(rows.num_rows, bool)
    fresh[0] = True
    for key in keys:
        codes = single(rows.column(key)).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        fresh[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(fresh)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared working folder and read it back.

    Later steps then neither repeat the work nor depend on executors that held it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(df: DataFrame, bytes_each: int) -> int:
    """Partitions so that each gets about ``bytes_each`` of a stored table's files.

    At least the session's number of shuffle partitions.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(-(-size // bytes_each), 1 << 20))


def free_name(taken: list[str], name: str) -> str:
    """A column name that the input does not use, in any letter case."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; ``lower`` is faster and does that to ASCII texts."""
    mapped = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(mapped)


def row_number(docs: DataFrame) -> Column:
    """The number of each row of a scan, the same in every scan of the same files.

    Spark cuts files by the cores it has at that moment, so executors that come
    or go between two scans would change the numbers. The first call therefore
    fixes ``spark.sql.files.minPartitionNum`` in a session that has not set it.
    """
    spark = docs.sparkSession
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """Rows of a scan with their numbers."""
    return docs.withColumn(name, row_number(docs))


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a scan whose numbers are not in the column ``row`` of another table."""
    name = free_name(docs.columns, "row_number")
    return numbered(docs, name).join(rows.select(F.col("row").alias(name)), name, "left_anti").select(*docs.columns)


def join_uneven(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of rows whose keys may be very unevenly common.

    ``table`` has one row for each key, and ``n``, its number of rows. Fewer than
    a thousand keys can hold more than a thousandth of all rows each; these are
    broadcast, so no task gets all rows of a common key.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * 1000 > total
    often = F.broadcast(table.where(common).drop("n"))
    return rows.join(often, key).union(rows.join(often.select(key), key, "left_anti").join(table.where(~common).drop("n"), key))
