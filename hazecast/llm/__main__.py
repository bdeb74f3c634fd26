"""Run one of the corpus queries: `python -m hazecast.llm NAME --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from hazecast.llm import queries
from hazecast.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.repeated_byte_report,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.nearest_embeddings,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the named query's rows as Parquet to a folder that does not exist yet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="hazecast.llm", description=main.__doc__)
    parser.add_argument("name", choices=list(queries_by_name))
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    args = parser.parse_args(arguments)
    queries_by_name[args.name](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
