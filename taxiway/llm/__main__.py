"""Run one corpus job on a dataset, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from taxiway.llm.jobs import JOBS
from taxiway.session import build_session
from taxiway.sources.folders import write_new
from taxiway.sources.scratch import clear_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(prog="python -m taxiway.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the dataset's folder")
    parser.add_argument("--save", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        write_new(JOBS[args.job](spark, args.data), args.save)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
