"""Apply one corpus operator to the tables of a folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from skilltide.llm import queries
from skilltide.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.document_licences,
    queries.page_texts,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.repeated_passage_report,
    queries.benchmark_contamination,
    queries.embedding_neighbours,
    queries.packing_manifest,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m skilltide.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
