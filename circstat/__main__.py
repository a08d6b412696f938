"""Command line: list the analyses, or run one over a data folder.

    python -m circstat list
    python -m circstat run material_share_by_year --tables /data/circulation [--out /results/mix] [--show 20]

Run it through ``spark-submit`` on a cluster; the session comes from the
submitting environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from circstat import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="circstat", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="store the result here as Parquet (a new run per call)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in jobs.available():
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"circstat {args.name}").getOrCreate()
    result = jobs.run(spark, args.name, args.tables, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
