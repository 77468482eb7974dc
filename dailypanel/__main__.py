"""Command line: run one job over a folder of landed tables.

    python -m dailypanel JOB DATA_DIR [--out PATH] [--rows N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing PATH).  ``python -m dailypanel --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dailypanel import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dailypanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with the landed Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {summary}")
        return
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = (
        SparkSession.builder.appName(f"dailypanel-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
