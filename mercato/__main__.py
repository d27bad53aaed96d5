"""Command line: run one job over a data folder.

    python -m mercato list
    python -m mercato JOB FOLDER [--show N] [--out PATH] [--target PATH] [--csv]

``--target`` is the lasting folder of a job that writes tables: the next run
replaces or continues what is there. ``--csv`` reads header-CSV extracts.

``gold_quality_gate`` and ``warehouse_refresh`` end with exit status 1 when a
quality check failed, so a scheduler stops later loads.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from mercato import jobs
from mercato.sources.tables import EXTRACT_FORMAT


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="mercato")
    p.add_argument("job")
    p.add_argument("folder", nargs="?")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--out", help="write the result to this new folder as Parquet instead of printing")
    p.add_argument("--target", help="lasting folder of a job that writes tables")
    p.add_argument("--csv", action="store_true", help="the extracts are header-CSV files")
    a = p.parse_args(argv)
    if a.job == "list":
        print("\n".join(job_names()))
        return 0
    if a.job not in job_names() or not a.folder:
        p.error(f"unknown job or missing folder; try: python -m mercato list")
    job = getattr(jobs, a.job)
    if a.target and "target" not in inspect.signature(job).parameters:
        p.error(f"{a.job} has no lasting tables")
    spark = SparkSession.builder.appName(f"mercato-{a.job}").getOrCreate()
    if a.csv:
        spark.conf.set(EXTRACT_FORMAT, "csv")
    result = job(spark, a.folder, a.target) if a.target else job(spark, a.folder)
    if a.out:
        result.write.parquet(a.out)
    else:
        result.show(a.show, truncate=False)
    if a.job == "gold_quality_gate" and not result.collect()[0]["passed"]:
        return 1
    if a.job == "warehouse_refresh" and not all(r["published"] for r in result.collect()):
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
