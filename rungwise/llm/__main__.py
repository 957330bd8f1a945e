"""Command-line interface: ``python -m rungwise.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rungwise.llm.jobs import JOBS
from rungwise.session import create_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job on a folder of corpus tables, and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="rungwise.llm", description=main.__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="must not exist yet"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or create_session()
    jobs_by_name[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
