"""Command line: ``python -m viewtrail last-access INPUT TARGET [N]`` (or via spark-submit).

INPUT is a log file, folder, glob or comma-separated list; TARGET a folder, or
``database.collection`` with ``--format mongodb``; N the accesses kept per
viewer (default 3; -1 keeps all).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from viewtrail.plans.jobs import run_last_access_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewtrail")
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("last-access", help="each identified viewer's last N accesses as documents")
    job.add_argument("input", help="log files: a path, folder, glob or comma-separated list")
    job.add_argument("target", help="output folder, or database.collection for --format mongodb")
    job.add_argument("n", nargs="?", type=int, default=3, help="accesses kept per viewer (default 3)")
    job.add_argument("--format", default="json", help="json (default), parquet or mongodb")
    job.add_argument(
        "--mode", default="append", choices=["append", "overwrite", "publish"],
        help="append (default), overwrite, or publish as an all-or-nothing run",
    )
    job.add_argument(
        "--option", action="append", default=[], metavar="KEY=VALUE",
        help="an option of the writer, such as connection.uri=...; may be repeated",
    )
    args = parser.parse_args(argv)
    options = dict(option.split("=", 1) for option in args.option)
    spark = SparkSession.builder.appName("viewtrail-last-access").getOrCreate()
    run_last_access_job(spark, args.input, args.target, args.n, args.format, args.mode, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
