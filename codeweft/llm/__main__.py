"""Run a corpus query from the command line, and save its result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from codeweft.llm import queries
from codeweft.session import start_session
from codeweft.storage.output import Output

QUERIES = (
    queries.url_verdicts,
    queries.near_duplicate_documents,
    queries.near_duplicate_pairs,
    queries.document_fingerprints,
    queries.source_mix,
    queries.personal_data,
    queries.pseudo_likelihoods,
    queries.token_round_trips,
    queries.toxicity_scores,
    queries.near_duplicate_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("codeweft.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--tables", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument("--output", required=True, help="output root")
        subparser.add_argument("--master")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = start_session(args.master)
    Output(spark, args.output).write_table(args.name, args.query(spark, args.tables))


if __name__ == "__main__":
    main()
