"""Run a job from the command line or ``spark-submit``.

    python -m tripkit list
    python -m tripkit run top_routes /data/taxi --show 20
    spark-submit --master yarn tripkit/__main__.py run route_stats /data/taxi --output /out/routes

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever the launcher configures.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import (
    audits,
    cleaning,
    dispatch,
    features,
    modeling,
    predictions,
    profiling,
    reports,
    resubmissions,
    routes,
    streams,
    timelines,
    zones,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes (spark, data_dir), by name."""
    modules = (
        audits, cleaning, resubmissions, timelines, zones, dispatch, profiling, features, reports, routes, modeling,
        predictions, streams,
    )
    found: dict[str, Job] = {}
    for module in modules:
        for name in module.JOBS:
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripkit", description="Taxi trip analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding trip_records.parquet and the other tables")
    run.add_argument("--output", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            first = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {first[0] if first else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'tripkit list'")
    spark = SparkSession.builder.appName(f"tripkit {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
