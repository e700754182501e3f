"""Run one job over a folder of input tables and print its result.

    python -m tripmart <job> <tables_dir> [--rows N] [--master local[*]]

Jobs are the public functions of ``tripmart.plans`` taking ``(spark, tables_dir)``;
``python -m tripmart list`` names them.
"""

from __future__ import annotations

import argparse
import inspect

from tripmart.plans import builds, dashboard_jobs, governed_jobs, layout_jobs, reports, staging_jobs, usage_jobs
from tripmart.session import local_session

_MODULES = [staging_jobs, reports, builds, governed_jobs, layout_jobs, dashboard_jobs, usage_jobs]


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` defined in the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tripmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--cores", default="*", help="local cores when no cluster session exists")
    args = parser.parse_args()
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = local_session(cores=args.cores)
    available[args.job](spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
