"""Command line: list the ready-made jobs or run one and write its result.

    python -m tablekit list
    python -m tablekit run JOB DATA_DIR OUTPUT [--format parquet]

``DATA_DIR`` is the folder holding the job's tables (one Parquet file per
table); ``OUTPUT`` receives the job's result (``--overwrite`` replaces an
existing one). Run it
with ``spark-submit`` on a cluster so the session gets the cluster's settings.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import tablekit.plans


def jobs() -> dict[str, Callable]:
    """Every function in ``tablekit.plans`` taking ``(spark, data_dir)``."""
    found: dict[str, Callable] = {}
    for mod in pkgutil.iter_modules(tablekit.plans.__path__):
        module = importlib.import_module(f"tablekit.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--overwrite", action="store_true", help="replace existing output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablekit-{args.job}").getOrCreate()
    mode = "overwrite" if args.overwrite else "errorifexists"
    available[args.job](spark, args.data_dir).write.mode(mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
