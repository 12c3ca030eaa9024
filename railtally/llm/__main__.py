"""Command-line interface for the corpus reports: ``python -m railtally.llm <report> <corpus> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from railtally.llm import queries
from railtally.runtime import build_session

REPORTS = (
    queries.personal_data,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.similar_documents,
    queries.similar_embeddings,
    queries.repeated_passages,
    queries.mixing_rates,
    queries.packed_pieces,
    queries.token_file_contents,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="railtally.llm",
        description="Apply one operator to a whole corpus.",
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "report",
        choices=reports,
        metavar="report",
        help="one of the reports listed below",
    )
    parser.add_argument("corpus", help="folder with the Parquet tables of the corpus")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    reports[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
