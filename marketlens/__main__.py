"""Run one report job: ``python -m marketlens <job> <data_dir> [--show N] [--run-day YYYY-MM-DD]``."""

from __future__ import annotations

import argparse
import sys

from marketlens.jobs.registry import JOBS
from marketlens.session import build_session
from marketlens.workspace import remove_work


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--run-day", default=None, help="run day (default from settings)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.run_day:
        spark.conf.set("marketlens.run_day", args.run_day)
    try:
        JOBS[args.job](spark, args.data_dir).show(args.show, truncate=False)
    finally:
        remove_work(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
