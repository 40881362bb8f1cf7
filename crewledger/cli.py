"""CLI that exposes each query as a subcommand and its keyword-only parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from crewledger.catalog import COMMANDS, Query, get_query_summary
from crewledger.plans.layoffs.importing import NULL_TEXT
from crewledger.session import build_session


def decimal(text: str) -> Decimal:
    """Parse a ``Decimal``, raising ``ValueError`` on invalid input as ``argparse`` expects."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: decimal,
    Mapping: json.loads,
}

# Supported output formats, with the options needed to preserve whitespace and empty strings.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": NULL_TEXT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    origin = get_origin(parameter.annotation)
    is_wrapped = origin in (Sequence, UnionType)
    value_type = (
        get_args(parameter.annotation)[0] if is_wrapped else parameter.annotation
    )
    converter = _ARGUMENT_PARSERS.get(get_origin(value_type) or value_type, value_type)
    option = {
        "type": converter,
        "nargs": "+" if origin is Sequence else None,
        "required": True,
    }
    if parameter.default is not parameter.empty:
        defaults = parameter.default if origin is Sequence else [parameter.default]
        default_text = " ".join(map(str, defaults)).replace("%", "%%")
        option.update(
            required=False, default=parameter.default, help=f"default: {default_text}"
        )
    if parameter.name == "as_of":
        option.update(
            default=None, help=f"needed with --output-dir; trial {option['help']}"
        )
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def _add_arguments(subparser: argparse.ArgumentParser, query: Query) -> None:
    parameters = inspect.signature(query).parameters
    subparser.add_argument(
        "--input-dir", required=True, help="a folder, or catalog:DATABASE"
    )
    if "output_dir" in parameters:
        subparser.add_argument(
            "--output-dir", help="where tables are stored; omit for a trial run"
        )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(subparser, parameter)
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new folder"
    )
    subparser.add_argument(
        "--format", choices=_FORMAT_OPTIONS, default="parquet", help="default: parquet"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="default: 20"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per catalog query."""
    parser = argparse.ArgumentParser(prog="crewledger")
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=get_query_summary(query).replace("%", "%%"),
            description=inspect.getdoc(query),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, query)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query, optionally save the result, and show the first rows."""
    options = dict(vars(args))
    query = COMMANDS[options.pop("query")]
    path = options.pop("save")
    num_rows = options.pop("show")
    file_format = options.pop("format")
    if "as_of" in options and options["as_of"] is None:
        if options.get("output_dir"):
            raise ValueError("a run that stores its tables needs --as-of")
        del options["as_of"]
    result = query(spark, **options)
    if path:
        result.write.save(path, file_format, **_FORMAT_OPTIONS[file_format])
        result = spark.read.load(
            path, file_format, result.schema, **_FORMAT_OPTIONS[file_format]
        )
    if num_rows:
        result.show(num_rows, truncate=50)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session.

    Exits with status 1 on a missing table, schema mismatch, invalid option or rejected change.
    """
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    with build_session(f"crewledger {args.query}") as spark:
        try:
            run(spark, args)
        except (FileNotFoundError, ValueError) as error:
            parser.exit(1, f"crewledger: {error}\n")
