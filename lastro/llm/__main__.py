"""Apply a corpus operator to a directory of Parquet tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lastro.llm import queries
from lastro.runtime import start_session

_QUERIES = (
    queries.word_piece_counts,
    queries.quality_scores,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.text_duplicates,
    queries.bpe_round_trip,
    queries.personal_data,
    queries.language_model_scores,
    queries.secret_scan,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="python -m lastro.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(f"lastro {args.query}")
    queries_by_name[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
