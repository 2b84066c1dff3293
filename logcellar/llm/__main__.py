"""Apply a corpus operator to a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logcellar.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m logcellar.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.set_defaults(job=job)
        job_parser.add_argument("tables", help="the folder that holds the tables")
        job_parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    arguments.job(spark, arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
