"""Command-line interface with one subcommand per job.

A command is a function that takes a SparkSession and keyword-only options. Its name, docstring and
parameters define the subcommand's name, help text and flags. A parameter without a default becomes
a required flag.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ratebook import commands
from ratebook.config import RateIndex
from ratebook.plans.listing import discover_queries
from ratebook.session import build_session

OPTIONS = {
    "rates": {"help": "vendor rates"},
    "feed": {"help": "feed messages"},
    "currencies": {"help": "the currency master"},
    "items": {"help": "the series catalog"},
    "observations": {"help": "stored observations"},
    "staged": {"help": "a text-typed batch of observations"},
    "listed": {"help": "ids of the indexes that keep only newest versions"},
    "target": {
        "help": "the table to change; loads that only append also take catalog:<db.table>"
    },
    "definitions": {"help": "the table of index definitions"},
    "levels": {"help": "the table of granularity levels"},
    "table": {
        "choices": commands.TABLE_NAMES,
        "help": "which of the declared tables it is",
    },
    "source": {
        "help": "Parquet data that holds its first rows; it must not change afterwards"
    },
    "inbox": {"help": "the folder in which files arrive"},
    "output": {"help": "where the result is written"},
    "checkpoint": {"help": "where the stream keeps its progress"},
    "batch_folder": {
        "help": "where the batch's accepted and quarantined rows are kept"
    },
    "since": {
        "type": date.fromisoformat,
        "help": "load after this day, not the last loaded one",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the load time; by default now, in UTC",
    },
    "missing": {"choices": commands.GAP_LOADERS, "help": "what counts as a gap"},
    "partitions": {
        "type": int,
        "nargs": "+",
        "help": "the partitions, such as index ids",
    },
    "connections": {"help": "a JSON file that maps database names to JDBC options"},
    "source_database": {"help": "the name of the database with the rates"},
    "target_database": {
        "help": "the name of the database with the catalog and the observations"
    },
    "table_names": {
        "nargs": 3,
        "metavar": ("RATES", "ITEMS", "OBSERVATIONS"),
        "help": "what the databases call these tables, if not by their usual names",
    },
    "job": {"choices": commands.FEED_JOBS, "help": "what to make of the feed"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files_per_batch": {"type": int, "help": "the most files that one batch reads"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "the folder of input tables"},
    "parameter": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a value for the query, such as code=EUR or after=2020-01-31; may be repeated",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in `commands.COMMANDS`."""
    parser = argparse.ArgumentParser(
        "ratebook",
        description="Exchange-rate jobs on Spark.",
        epilog="An input is a table made by create-table, plain Parquet, or catalog:<db.table>. "
        "If it calls its columns otherwise, append their names: rates.parquet#rate_date=date.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.name == "index":
                _add_index_options(subparser, param.default)
            elif param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                required = param.default is param.empty
                subparser.add_argument(flag, required=required, **OPTIONS[param.name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the command, creating a SparkSession if none is provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if "index_id" in options:
        options["index"] = RateIndex(
            options.pop("index_id"),
            options.pop("level_id"),
            tuple(options.pop("exclude")),
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    command(spark or build_session(master), **options)


def _add_index_options(parser: argparse.ArgumentParser, default: RateIndex) -> None:
    group = parser.add_argument_group("the index that is fed")
    help_text = "default: %(default)s"
    group.add_argument("--index-id", type=int, default=default.index_id, help=help_text)
    group.add_argument("--level-id", type=int, default=default.level_id, help=help_text)
    group.add_argument(
        "--exclude", nargs="*", metavar="CODE", default=default.excluded, help=help_text
    )
