"""Command line: run one report over a folder of tables and store or show its result.

    python -m staylake list
    python -m staylake run monthly_revenue --tables /data/hotel --output /data/reports/monthly_revenue
    python -m staylake run top_spenders --tables /data/hotel --param as_of="2026-11-15 12:00:00" --param n=20
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from staylake.catalog import REPORTS

#: Rows printed when no output is given.
SHOWN = 50


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for the twelve tables")
    run.add_argument("--output", help="write the result here as Parquet (replacing it); otherwise print rows")
    run.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"staylake-{args.report}").getOrCreate()
    result = REPORTS[args.report](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        rows = result.limit(SHOWN + 1).collect()
        spark.createDataFrame(rows[:SHOWN], result.schema).show(SHOWN, truncate=False)
        if len(rows) > SHOWN:
            print(f"These are the first {SHOWN} rows; --output stores all of them.")
    return 0


if __name__ == "__main__":
    sys.exit(main())
