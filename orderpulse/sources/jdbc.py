"""Relational database sink for serving baselines and rankings.

Spark's JDBC writer needs the database's driver on the classpath. Baselines
are keyed by ``as_of_date``: the stored rows of the dates being written are
replaced and other dates are kept, so a rerun leaves the table unchanged.
The ranking table is replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a table's contents, keeping its column names and types."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def save_baseline_and_ranking(
    spark,
    baseline: DataFrame,
    ranking: DataFrame,
    url: str,
    baseline_table: str = "industry_baseline",
    ranking_table: str = "industry_ranking",
    properties: dict | None = None,
    first_run: bool = False,
) -> DataFrame:
    """Upsert baseline dates and replace the ranking; return the baseline
    table read back from the database.

    The stored baseline is merged in Spark: rows of dates not being written
    are kept and the written dates come from ``baseline``. The merge is
    checkpointed (cutting its lineage to the table it replaces) before the
    merged rows replace the table.
    """
    props = properties or {}
    merged = baseline
    if not first_run:
        stored = read_table(spark, url, baseline_table, props)
        kept = stored.join(baseline.select("as_of_date").distinct(), "as_of_date", "left_anti")
        merged = kept.unionByName(baseline).checkpoint(eager=True)
    replace_table(merged, url, baseline_table, props)
    replace_table(ranking, url, ranking_table, props)
    return read_table(spark, url, baseline_table, props)
