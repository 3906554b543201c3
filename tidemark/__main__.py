"""Command line: run one job, or publish a warehouse.

    spark-submit tidemark/__main__.py run metric_query /data/raw --output /data/out/metric_query
    python -m tidemark run cohort_summary /data/raw --show 20 --param granularity='"month"'
    python -m tidemark run metric_query /data/raw --param 'dims=["date_day","channel"]'
    python -m tidemark publish /data/raw /data/warehouse
    python -m tidemark list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tidemark import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("root", help="folder of raw tables or a published warehouse")
    run.add_argument("--output", help="write the result here as Parquet (overwrites)")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--param", action="append", default=[], metavar="NAME=JSON",
                     help='job parameter, e.g. date_range=["2024-11-01","2024-11-30"]')
    pub = sub.add_parser("publish", help="build and publish every table")
    pub.add_argument("raw_root")
    pub.add_argument("warehouse_root")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    from tidemark.session import build_session
    spark = build_session()
    if args.command == "publish":
        from tidemark.plans.publish import publish_warehouse
        publish_warehouse(spark, args.raw_root, args.warehouse_root).show(100, truncate=False)
        return 0
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = json.loads(value)
    df = getattr(jobs, args.job)(spark, args.root, **params)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
