"""Run one job and store its result.

    python -m orderpulse plans.fact_jobs.top_industry_movers <base> <output> [--format parquet]

``<job>`` is the dotted path of a job function below ``orderpulse`` taking
``(spark, base)``; its DataFrame is written to ``<output>`` (replaced).
Cluster settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import importlib

from orderpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderpulse", description="Run one orderpulse job and store its result.")
    parser.add_argument("job", help="dotted path below orderpulse, e.g. plans.fact_jobs.top_industry_movers")
    parser.add_argument("base", help="folder of the stored input tables")
    parser.add_argument("output", help="where the result is written (replaced)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    module_path, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"orderpulse.{module_path}"), name)
    spark = build_session(app_name=f"orderpulse {name}")
    job(spark, args.base).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
