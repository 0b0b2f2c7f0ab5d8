"""Run one of the corpus queries on a data folder and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vouchbook.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m vouchbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("vouchbook").getOrCreate()
    arguments.query(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
