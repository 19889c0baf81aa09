"""Command-line entry point of the daily trip ETL, for a scheduler to call.

    python -m tripflow.plans.daily --source <landed export> --root <zones folder> \
        --table warehouse_trips [--retries 1] [--retry-delay 300]

The run is safe to repeat: every output it writes is replaced as a whole,
so a failed run can simply be started again, by the scheduler or by
``--retries``.  The exit status is non-zero when the last attempt fails.
"""

from __future__ import annotations

import argparse
import sys
import time

from tripflow.plans.pipeline import run_pipeline
from tripflow.session import build_session


def run_daily(source: str, root: str, table: str, retries: int = 1, retry_delay: float = 300.0) -> int:
    """Run the ETL, retrying a failed attempt; return the warehouse row count.

    Each attempt gets the active session, or a new one if the last attempt
    stopped it.
    """
    if retries < 0:
        raise ValueError("retries must be zero or more")
    for attempt in range(retries + 1):
        try:
            spark = build_session(app_name="tripflow-daily")
            return run_pipeline(spark, source, root, table).count()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(retry_delay)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="landed trip export (Parquet)")
    parser.add_argument("--root", required=True, help="folder of the cleaned, curated and quarantine zones")
    parser.add_argument("--table", default="warehouse_trips", help="warehouse table to replace")
    parser.add_argument("--retries", type=int, default=1)
    parser.add_argument("--retry-delay", type=float, default=300.0, help="seconds between attempts")
    args = parser.parse_args(argv)
    rows = run_daily(args.source, args.root, args.table, args.retries, args.retry_delay)
    print(f"loaded {rows} trips into {args.table}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
