"""Run a corpus query from the command line: ``python -m fleetwright.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from fleetwright.llm import queries
from fleetwright.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.url_verdicts,
    queries.common_lines,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.benchmark_overlaps,
    queries.rendered_chats,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="fleetwright.llm", description="Apply a corpus operator to its table."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    arguments = parser.parse_args(argv)
    result_df = queries_by_name[arguments.query](
        build_session(arguments.query), arguments.data
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
