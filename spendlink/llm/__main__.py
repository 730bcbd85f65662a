"""Run a predefined corpus query: ``python -m spendlink.llm NAME FOLDER``."""

import argparse
from collections.abc import Sequence

from spendlink.llm import queries
from spendlink.session import build_session

QUERIES = (
    queries.archived_pages,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.packed_documents,
    queries.near_duplicates,
    queries.token_counts,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.listed_captures,
    queries.license_matches,
    queries.stored_tokens,
    queries.document_proofs,
    queries.infilling_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="spendlink.llm",
        description="Prepare training data from a folder of tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("folder")
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
