"""Run any analysis on a folder of Parquet tables and write its result.

    python -m lumenfold list
    python -m lumenfold run trips.pickups_by_zone /data/taxi /out/pickups_by_zone [--format parquet]

Analyses are the ``*_job(spark, folder)`` functions of the ``lumenfold.plans`` modules, named
``<module>.<analysis>``. The output folder is written with save mode ``errorifexists``, so an
existing result is never replaced by accident.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import lumenfold.plans


def discover() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All ``<module>.<analysis>`` names of the plans package, mapped to their job functions."""
    jobs = {}
    for info in pkgutil.iter_modules(lumenfold.plans.__path__):
        module = importlib.import_module(f"lumenfold.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[f"{info.name}.{name[: -len('_job')]}"] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lumenfold", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("analysis")
    run.add_argument("folder", help="folder holding one <table>.parquet per table")
    run.add_argument("output", help="output folder; must not exist yet")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    jobs = discover()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.analysis not in jobs:
        print(f"unknown analysis {args.analysis!r}; try: python -m lumenfold list", file=sys.stderr)
        return 2
    from lumenfold.sources import files

    session = spark or SparkSession.builder.appName(f"lumenfold-{args.analysis}").getOrCreate()
    files.write(jobs[args.analysis](session, args.folder), args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
