"""Run one job over a folder of tables and store its result.

Usage::

    python -m drytrace <job> <tables folder> <output folder> [--format csv|parquet]
    spark-submit --py-files drytrace.zip drytrace/__main__.py <job> <tables folder> <output folder>

Results are written partitioned by machine when the job has a ``machine``
column (CSV with a header, ``yyyy-MM-dd HH:mm:ss`` times and a column per
sensor where there are sensor values, or Parquet),
replacing only the machines present in the new result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from drytrace import jobs
from drytrace.sources.sinks import write_machine_csv, write_machine_table, write_wide_csv

# CSV results are sorted by those of these columns that they have.
ORDER = ("Timestamp", "source_file", "line_no")
JOB_NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="drytrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder for the result")
    parser.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"drytrace-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if "sensor_values" in result.columns and args.format == "csv":
        write_wide_csv(result, args.output, last=tuple(c for c in result.columns if c not in ("machine", "Time", "sensor_values")))
    elif "machine" in result.columns and args.format == "csv":
        write_machine_csv(result, args.output, sort_by=tuple(c for c in ORDER if c in result.columns))
    elif "machine" in result.columns:
        write_machine_table(result, args.output)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
