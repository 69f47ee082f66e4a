"""Run one report from the command line.

    python -m kvartal <report> <base_dir> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed. Under ``spark-submit`` the
session of the submission is used as it is; otherwise a local session is
started with the settings of ``kvartal.session.recommended_conf``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kvartal import jobs
from kvartal.session import recommended_conf
from kvartal.streaming import jobs as stream_jobs


def available_reports() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "base_dir"]:
                found[name] = fn
    return found


def start_session(name: str) -> SparkSession:
    """A session with the recommended query settings where the submission left them open.

    The number of shuffle partitions is always the submission's or Spark's own.
    """
    spark = SparkSession.builder.appName(name).getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in recommended_conf().items():
        if spark.conf.isModifiable(key) and key != "spark.sql.shuffle.partitions" and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    reports = available_reports()
    parser = argparse.ArgumentParser(prog="kvartal", description="Run a listing-market report.")
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("base_dir", help="folder holding flats, advertisement, city, "
                        "settlement_type; or catalog:<database>")
    parser.add_argument("--out", help="write the result to this new path (an existing path is an "
                        "error) instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or start_session(f"kvartal-{args.report}")
    result = reports[args.report](spark, args.base_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
