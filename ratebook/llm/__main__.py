"""Run one corpus operator on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ratebook.llm import queries
from ratebook.session import build_session

QUERIES = (
    queries.rule_verdicts,
    queries.rule_ablation,
    queries.quality_scores,
    queries.similar_documents,
    queries.benchmark_leaks,
    queries.secrets,
    queries.personal_data,
    queries.document_tokens,
    queries.source_mix,
    queries.chat_examples,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in `argv`, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser("ratebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
