"""Run a text query from the command line: ``python -m lodgelens.llm NAME --data DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodgelens.llm import queries
from lodgelens.session import build_session

COMMANDS = {
    "languages": queries.language_predictions,
    "licenses": queries.license_report,
    "boilerplate": queries.without_boilerplate,
    "near-duplicates": queries.near_duplicates,
    "repeats": queries.repeated_passages,
    "search": queries.similar_documents,
    "mix": queries.source_mix,
    "tokens": queries.token_digests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m lodgelens.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument("--save", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result_df = COMMANDS[args.command](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
