"""Command-line runner for the batch jobs, for spark-submit or python -m.

    python -m mention_signals.run JOB --base /data/mention_signals --out /data/out/JOB
    python -m mention_signals.run build_marts --base /data/mention_signals --out /data/marts
    python -m mention_signals.run --list

A job reads the stored tables under --base and its result is written to --out as
Parquet (replacing an earlier result there). build_marts writes the three marts under
--out and prints the data-test results.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mention_signals.plans import analytics, checks, core, loading, merging, regular, reporting, studies

JOB_MODULES = (core, loading, checks, merging, regular, reporting, analytics, studies)


def available_jobs() -> dict:
    """Every public (spark, base_dir) job of the plan modules, by function name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "base_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, or build_marts")
    parser.add_argument("--base", help="folder holding the stored tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(["build_marts", *sorted(jobs)]))
        return 0
    if not args.base or not args.out:
        parser.error("--base and --out are required")

    from mention_signals.session import build_session

    spark = build_session()
    if args.job == "build_marts":
        from mention_signals.plans.pipeline import build_marts_job

        results = build_marts_job(spark, args.base, args.out)
        results.show(truncate=False)
        return 0 if all(r.status == "pass" for r in results.collect()) else 1
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    jobs[args.job](spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
