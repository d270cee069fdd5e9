"""Command-line entry point: `python -m orderloom.llm QUERY DATA OUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm.queries import QUERIES, token_file_contents
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the `QUERIES` over a folder of tables, and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="orderloom.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables, which is only read"
        )
        subparser.add_argument("out", help="new folder for the result")
        if query is token_file_contents:
            subparser.add_argument("out_dir", help="new folder for the token files")
        subparser.set_defaults(query=query)
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    output_path = args.pop("out")
    query(spark or build_session(), **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
