"""Command line: ``python -m trendlake JOB ROOT [--show N] [--out PATH]``.

Runs one job over a table root and prints its first rows, or writes the
whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from trendlake.jobs import JOBS
from trendlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, and print or write its result."""
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding one <table>.parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the full result as Parquet to this new folder instead of printing")
    parser.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
