"""Run one job by name and write its result.

    spark-submit lakeworks/cli.py star_category_revenue /data/tables /out/revenue
    python -m lakeworks.cli --list

Jobs are the functions of ``lakeworks.plans`` that take a session and the
folder of input tables. The session is the one ``spark-submit`` configures
(``getOrCreate``), so cluster settings such as the checkpoint folder and
shuffle partitions come from the submission.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans import customers, layout, members, parking, retail, streams, tables

MODULES = [retail, customers, parking, members, tables, layout, streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public plan function taking ``(spark, folder)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a lakeworks job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.folder and args.out):
        parser.error("job, folder and out are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"lakeworks-{args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
