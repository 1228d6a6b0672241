"""CLI for the training-data queries: ``python -m batchlens.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from batchlens.llm import queries
from batchlens.session import application
from batchlens.sources.files import require_path_absent
from batchlens.sources.tables import write_table

QUERIES = {
    "token-counts": queries.token_counts,
    "nearest-vectors": queries.nearest_vectors,
    "token-files": queries.stored_token_ids,
    "secrets": queries.secret_spans,
    "near-copies": queries.near_copies,
    "exact-copies": queries.exact_copies,
    "toxicity": queries.toxicity_scores,
    "repeated-passages": queries.repeated_passages,
    "packing": queries.packed_sequences,
    "mix": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a data folder and store its result in a new folder."""
    parser = argparse.ArgumentParser("batchlens.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, query in QUERIES.items():
        summary = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.add_argument("data_dir")
        command.add_argument("output_path")
    args = parser.parse_args(argv)
    query = QUERIES[args.command]
    with application(f"batchlens {args.command}") as spark:
        require_path_absent(spark, args.output_path)
        if "output" in inspect.signature(query).parameters:
            query(spark, args.data_dir, args.output_path)
        else:
            write_table(query(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
