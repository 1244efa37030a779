"""Run one job from the command line.

    python -m lakecraft <module>.<job> <raw folder> [--out PATH] [--rows N]

``<module>.<job>`` names a function of ``lakecraft.jobs`` taking (spark,
folder), e.g. ``reports.top_customers`` or ``builds.gated_build``.  The
result is shown (first ``--rows`` rows) or, with ``--out``, written as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from lakecraft.session import build_session


def resolve(name: str):
    module, _, job = name.rpartition(".")
    if not module or not job:
        raise SystemExit("name the job as <module>.<job>, e.g. reports.top_customers")
    fn = getattr(importlib.import_module(f"lakecraft.jobs.{module}"), job, None)
    if fn is None or not callable(fn) or list(inspect.signature(fn).parameters)[:2] != ["spark", "folder"]:
        raise SystemExit(f"no job {name} taking (spark, folder)")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakecraft", description=__doc__.splitlines()[1])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    # Check suites and gated builds report an outcome per check: a failed one fails the command.
    return int("outcome" in result.columns and not result.where("outcome IN ('fail', 'error')").isEmpty())


if __name__ == "__main__":
    raise SystemExit(main())
