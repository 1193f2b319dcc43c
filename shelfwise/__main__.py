"""Run a named job from the command line.

    python -m shelfwise JOB DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]

Under spark-submit, ship the package with ``--py-files`` and call
:func:`main` from the submitted script.

The job reads the tables under DATA_DIR. With ``--output`` its result is
written there (replacing the folder); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import export_jobs, feed_jobs, retail_reports
from shelfwise.sources.writers import write_report

JOB_MODULES = (retail_reports, export_jobs, feed_jobs)


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description="Run a named retail job.")
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding products, stores, transactions and transaction_feed as Parquet")
    parser.add_argument("--output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = spark or SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        write_report(result, args.format, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
