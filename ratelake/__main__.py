"""Run one job from the command line.

    python -m ratelake --list
    python -m ratelake state_performance /data/tables --show 20
    python -m ratelake review_star_join /data/tables --out /data/reports/star_join

Without ``--local`` the job runs in the session that ``spark-submit`` (or the environment) sets
up; ``--local`` starts a local session with the settings of ``ratelake.session.local_session``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ratelake.plans import approx, curate, daily, friends, ingest, messages, models, publish, reports, streams
from ratelake.session import local_session

MODULES = (reports, curate, messages, ingest, daily, streams, friends, approx, models, publish)


def jobs() -> dict:
    """Every public job of the plan modules: functions of ``(spark, root)`` returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratelake", description="Run one ratelake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables as {name}.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--overwrite", action="store_true", help="replace --out if it exists")
    parser.add_argument("--local", action="store_true", help="run in a local session")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error("give a job from --list and the tables folder")
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
