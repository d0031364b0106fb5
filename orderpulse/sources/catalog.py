"""Catalog tables over the order-industry folders.

The batch folder is a partitioned Parquet table whose partitions the catalog
tracks; the stream folder is read through its file-sink commit log. A view
under the requested name unions both, so SQL users query one name and
filters on ``date`` prune partitions on both sides. Registration never
copies or alters files, and dropping the tables keeps them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_DDL_COLUMNS = "order_id STRING, customer_id STRING, `timestamp` TIMESTAMP, amount DOUBLE, industry STRING, `date` DATE"
FACT_SELECT = "order_id, customer_id, `timestamp`, `date`, amount, industry"


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, table: str) -> str | None:
    """The location of a catalog table, None when the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next((r[1] for r in rows if r[0] == "Location"), None)


def _same_path(a: str | None, b: str) -> bool:
    if a is None:
        return False

    def strip(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    return strip(a) == strip(b)


STREAM_DDL_COLUMNS = (
    "order_id STRING, customer_id STRING, `timestamp` TIMESTAMP, amount DOUBLE, industry STRING, "
    "record_partition INT, record_offset BIGINT, `date` DATE"
)
REPLAY_DDL_COLUMNS = (
    "order_id STRING, customer_id STRING, `timestamp` TIMESTAMP, amount DOUBLE, industry STRING, "
    "record_partition INT, record_offset BIGINT, replay INT, `date` DATE"
)


def _ensure_table(
    spark: SparkSession, table: str, location: str, columns: str = FACT_DDL_COLUMNS, partitions: str = "`date`"
) -> bool:
    """Create an external partitioned table over ``location`` unless it
    already points there (keeping its partition state). A table of that name
    over another location is dropped first; its files stay. Returns whether
    the table was created."""
    current = table_location(spark, table)
    if _same_path(current, location):
        return False
    if current is not None:
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({partitions}) LOCATION {_quote(location)}"
    )
    return True


def _compacted_tables(spark: SparkSession, name: str) -> list[tuple[int, str, list[str]]]:
    """Compacted-date tables of a fact table, oldest first: (version, table,
    dates it holds). The dates are kept as a table property."""
    prefix = f"{name}_compacted_"
    found = []
    for t in spark.catalog.listTables():
        if t.name.startswith(prefix) and t.name[len(prefix):].isdigit():
            props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {t.name}").collect()}
            dates = [d for d in props.get("compacted_dates", "").split(",") if d]
            found.append((int(t.name[len(prefix):]), t.name, dates))
    return sorted(found)


def _not_in(dates) -> str:
    if not dates:
        return ""
    listed = ", ".join(f"DATE '{d}'" for d in sorted(dates))
    return f" WHERE `date` IS NULL OR `date` NOT IN ({listed})"


def _and(where: str, predicate: str | None) -> str:
    if not predicate:
        return where
    return f"{where} AND ({predicate})" if where else f" WHERE ({predicate})"


def _newest_file(spark: SparkSession, location: str | None, date: str) -> int:
    """When the last file of a date was written, 0 if there is none."""
    if location is None:
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/date={date}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((f.getModificationTime() for f in fs.listStatus(folder)), default=0) if fs.exists(folder) else 0


def _up_to_date(spark: SparkSession, name: str, table: str, dates: list[str]) -> list[str]:
    """The compacted dates whose source folders have not changed since.

    A late row, a reload or a replay writes newer files; the date is then read
    from its sources again, which compaction leaves in place.
    """
    compacted = table_location(spark, table)
    sources = [table_location(spark, f"{name}_{part}") for part in ("batch", "stream", "replays")]
    return [d for d in dates if max(_newest_file(spark, s, d) for s in sources) < _newest_file(spark, compacted, d)]


def _define_view(spark: SparkSession, name: str) -> None:
    """(Re)define the view: each date is read from the newest compacted
    table holding it, unless rows of that date were written since; those and
    all other dates are read from the batch and stream tables, with
    replayed topic records taken from their latest replay. One
    ``CREATE OR REPLACE VIEW`` switches readers at once."""
    compacted = _compacted_tables(spark, name)
    covered: set[str] = set()
    parts = []
    for _, table, stored in reversed(compacted):
        dates = _up_to_date(spark, name, table, stored)
        if left := sorted(set(dates) - covered):
            listed = ", ".join(f"DATE '{d}'" for d in left)
            parts.append(f"SELECT {FACT_SELECT} FROM {table} WHERE `date` IN ({listed})")
            covered |= set(left)
    rest = _not_in(covered).replace(" WHERE ", " WHERE (", 1) + ")" if covered else ""
    parts.append(f"SELECT {FACT_SELECT} FROM {name}_batch{rest}")
    stream_keep = replay_keep = None
    if spark.catalog.tableExists(f"{name}_replays"):
        props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}_replays").collect()}
        stream_keep, replay_keep = props.get("stream_keep"), props.get("replay_keep")
    if spark.catalog.tableExists(f"{name}_stream"):
        parts.append(f"SELECT {FACT_SELECT} FROM {name}_stream{_and(rest, stream_keep)}")
    if replay_keep:
        parts.append(f"SELECT {FACT_SELECT} FROM {name}_replays{_and(rest, replay_keep)}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + " UNION ALL ".join(parts))


def register_fact_table(
    spark: SparkSession,
    name: str,
    batch_location: str,
    stream_location: str | None = None,
    replays_location: str | None = None,
    replay_predicates: tuple[str, str] | None = None,
) -> DataFrame:
    """Register the fact folders under ``name`` and return the table by name.

    ``replays_location`` and ``replay_predicates`` (see
    :func:`orderpulse.plans.facts.replay_filters`) make replayed topic
    ranges replace the stream's rows of those records.
    """
    batch_table = f"{name}_batch"
    if _ensure_table(spark, batch_table, batch_location):
        spark.catalog.recoverPartitions(batch_table)
        for _, table, _ in _compacted_tables(spark, name):
            spark.sql(f"DROP TABLE {table}")
    if stream_location:
        _ensure_table(spark, f"{name}_stream", stream_location, STREAM_DDL_COLUMNS)
    replays = f"{name}_replays"
    if replays_location and replay_predicates:
        _ensure_table(spark, replays, replays_location, REPLAY_DDL_COLUMNS, "replay, `date`")
        spark.catalog.recoverPartitions(replays)
        stream_keep, replay_keep = replay_predicates
        spark.sql(f"ALTER TABLE {replays} SET TBLPROPERTIES ('stream_keep'='{stream_keep}', 'replay_keep'='{replay_keep}')")
    elif spark.catalog.tableExists(replays):
        spark.sql(f"DROP TABLE {replays}")
    _define_view(spark, name)
    return spark.table(name)


def refresh_fact_table(spark: SparkSession, name: str) -> None:
    """Make dates written since registration visible."""
    spark.catalog.recoverPartitions(f"{name}_batch")
    if spark.catalog.tableExists(f"{name}_stream"):
        spark.catalog.refreshTable(f"{name}_stream")
    # Compacted dates that have newer rows are read from their sources again.
    _define_view(spark, name)


def partition_dates(spark: SparkSession, table: str) -> list:
    """The date partitions the catalog lists for a table (metadata only)."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    values = [r[0].split("=", 1)[1] for r in rows]
    return [v for v in values if v != "__HIVE_DEFAULT_PARTITION__"]


def compact_partitions(spark: SparkSession, name: str, dates: list, root: str, files_per_date: int | None = None) -> list:
    """Rewrite the listed dates of a registered fact table, from both the
    batch and the stream folders, into few large files: as many as
    the size of a date asks for, or ``files_per_date``.

    One job writes the rows of every listed date, read through the view,
    into a new folder, registered as the next compacted-date table; then one
    view redefinition makes readers take those dates from it. Readers see
    either the old files of a date or the new ones, never both or neither.
    Other dates keep their files, and no file is deleted.
    """
    dates = sorted({str(d) for d in dates})
    if not dates:
        return []
    previous = _compacted_tables(spark, name)
    version = (previous[-1][0] + 1) if previous else 1
    table = f"{name}_compacted_{version}"
    target = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows = spark.table(name).where(F.col("date").isin([F.lit(d).cast("date") for d in dates]))
    if files_per_date is None:
        rows = rows.hint("rebalance", F.col("date"))
    else:
        rows = rows.repartition(F.col("date"), F.pmod(F.xxhash64("order_id", "industry"), F.lit(files_per_date)))
    rows.write.partitionBy("date").parquet(target)
    spark.sql(
        f"CREATE TABLE {table} ({FACT_DDL_COLUMNS}) USING parquet PARTITIONED BY (`date`) "
        f"LOCATION {_quote(target)} TBLPROPERTIES ('compacted_dates'='{','.join(dates)}')"
    )
    spark.catalog.recoverPartitions(table)
    _define_view(spark, name)
    return dates


def create_table(spark: SparkSession, name: str, rows: DataFrame, format: str, location: str, partition_by: list[str] | None = None) -> None:
    """Create a catalog table from some rows, or replace all of its rows.

    ``format`` is any that the session can write; one that is not installed is
    an error, and the table stays as it was.
    """
    writer = rows.write.format(format).mode("overwrite").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def describe_rows(spark: SparkSession, names: list[str]) -> DataFrame:
    """For each column of some tables, read by name: all rows and those where it is not NULL."""
    found = []
    for name in names:
        table = spark.table(name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(table.columns)])
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"filled_{i}").alias("filled")) for i, c in enumerate(table.columns)])
        found.append(counts.select(F.lit(name.split(".")[-1]).alias("table_name"), "rows", F.inline(columns)))
    return reduce(DataFrame.union, found).select("table_name", "column_name", "rows", "filled")
