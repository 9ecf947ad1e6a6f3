"""Run one job from the command line.

    spark-submit --py-files ridelake.zip -m ridelake JOB TABLES_DIR [--out PATH] [--show N]
    python -m ridelake platform_by_year /data/tables --show 20

The job's result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelake import jobs


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def describe() -> str:
    """One line per job: its name and what it does."""
    return "\n".join(f"{name:30s} {(inspect.getdoc(getattr(jobs, name)) or '').splitlines()[0]}"
                     for name in available())


def main(argv=None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print(describe())
        return
    parser = argparse.ArgumentParser(prog="ridelake", description="Run a ridelake job (--list shows them).")
    parser.add_argument("job", choices=available())
    parser.add_argument("tables_dir", help="folder with trip_records.parquet, zone_lookup.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
