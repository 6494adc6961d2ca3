"""Command-line runner: ``python -m revcycle <job> <root> [--output PATH] [--show N]``.

Runs one job from ``revcycle.jobs`` over the raw landing tables under
``root``.  With ``--output`` the result is written as Parquet to that path
(which must not exist yet); otherwise the first rows are printed.
``python -m revcycle --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revcycle import jobs


def available_jobs() -> dict:
    skip = {"models", "checkpointed_models", "inbound_lines"}
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revcycle", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example payer_performance")
    parser.add_argument("root", nargs="?", help="folder holding the raw landing tables")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; use --list")
    from revcycle.session import build_session
    spark = build_session(args.master, app_name=f"revcycle-{args.job}")
    result = names[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
