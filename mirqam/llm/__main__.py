"""Run one operator on a directory of tables: ``python -m mirqam.llm OPERATOR TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mirqam.llm import queries

_COMMANDS = {
    "quality": queries.quality_scores,
    "language": queries.languages,
    "simhash": queries.simhash_groups,
    "minhash": queries.minhash_fingerprints,
    "embeddings": queries.embedding_groups,
    "pii": queries.personal_data_spans,
    "licenses": queries.document_licenses,
    "url-filter": queries.url_verdicts,
    "mixing": queries.source_mix,
    "pieces": queries.document_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write one operator's result as Parquet. Cluster settings come from ``spark-submit``."""
    parser = ArgumentParser(
        prog="python -m mirqam.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(
        dest="operator", metavar="operator", required=True
    )
    for name, query in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"mirqam {args.operator}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    _COMMANDS[args.operator](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
