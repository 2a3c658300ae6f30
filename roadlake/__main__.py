"""Run a named job from the command line.

    python -m roadlake list
    python -m roadlake <job> <tables_dir> [--show N] [--output PATH] [--master URL]

A job is any function ``name(spark, tables_dir)`` of the ``roadlake.plans``
modules. ``--output`` writes the result as Parquet (replacing the folder);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import roadlake.plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(roadlake.plans.__path__):
        module = importlib.import_module(f"roadlake.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from roadlake.session import build_session
    spark = build_session(app_name=f"roadlake-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
