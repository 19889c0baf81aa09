"""Run one job from the command line and write its result.

    python -m tripflow.plans.run_job --list
    python -m tripflow.plans.run_job <job> --data <landed sources folder> --out <folder> [--format parquet]

A job is any ``<name>_job`` function of ``tripflow.plans.jobs``; it reads
the sources in the data folder and its result is written to ``--out``,
replacing an earlier result there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripflow.plans import jobs
from tripflow.session import build_session

FORMATS = ("parquet", "csv", "json")


def available_jobs() -> dict[str, object]:
    """Job name (without the ``_job`` suffix) to its function."""
    return {name[: -len("_job")]: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if name.endswith("_job") and not name.startswith("_")}


def run(name: str, data_dir: str, out: str, fmt: str = "parquet") -> int:
    """Run a job, write its result and return the number of rows written."""
    spark = build_session(app_name=f"tripflow-{name}")
    result = available_jobs()[name](spark, data_dir).persist()
    try:
        writer = result.write.mode("overwrite")
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.format(fmt).save(out)
        return result.count()
    finally:
        result.unpersist()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--data", help="folder with one <table>.parquet per landed source")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available_jobs() or not args.data or not args.out:
        parser.error("give a known job name, --data and --out")
    rows = run(args.job, args.data, args.out, args.format)
    print(f"{args.job}: wrote {rows} rows to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
