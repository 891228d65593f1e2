"""Run one job from the command line and write its result as Parquet.

    python -m wattline monthly_by_plant /data/plants /out/monthly [--master local[*]]
    python -m wattline --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattline import jobs
from wattline.session import build_session


def available() -> dict:
    """Public job functions of :mod:`wattline.jobs` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattline", description="Run a wattline job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from the environment")
    parser.add_argument("--run-folder", help="for ingest_and_report: keeps its store and reports, and resumes a stopped run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if (not (args.job and args.folder and args.output) or args.job not in table
            or args.run_folder and "run_folder" not in inspect.signature(table[args.job]).parameters):
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"wattline-{args.job}")
    more = {"run_folder": args.run_folder} if args.run_folder else {}
    table[args.job](spark, args.folder, **more).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
