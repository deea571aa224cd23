"""Command line: run a report over a data set folder and write its result.

    python -m quarry list
    python -m quarry run daily_revenue_by_product_id --data /data/retail --out /out/drp
    spark-submit --master yarn -m quarry run ...   (or any launcher that runs this module)

A report is any ``run_<name>(spark, data_dir)`` function of the report
modules. The result is written as Parquet (or ``--format``), replacing the
target.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import area_crime, flights, incidents, players, quotes, retail_jobs
from quarry.session import build_session
from quarry.sources.files import write_format

REPORT_MODULES = (retail_jobs, incidents, area_crime, flights, players, quotes)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report that runs over a data set folder, by name."""
    found = {}
    for module in REPORT_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write its result")
    run.add_argument("report")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--files", type=int, default=None, help="at most this many output files")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(reports()))
        return 0
    known = reports()
    if args.report not in known:
        parser.error(f"unknown report {args.report!r}; see 'quarry list'")
    spark = build_session(app_name=f"quarry-{args.report}")
    result = known[args.report](spark, args.data)
    write_format(result, args.out, args.format, files=args.files, mode="overwrite")
    return 0


if __name__ == "__main__":
    sys.exit(main())
