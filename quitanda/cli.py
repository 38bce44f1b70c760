"""CLI for running the batch job, ingesting CSV exports, and running or listing queries."""

from __future__ import annotations

import argparse
import inspect
import json
import posixpath
import sys
from collections.abc import Sequence
from pathlib import Path

from quitanda.config import Rules
from quitanda.marketplace import Marketplace
from quitanda.plans.ingestion import ingest
from quitanda.plans.job import run_job
from quitanda.registry import find_queries
from quitanda.schemas import InputError
from quitanda.session import build_session
from quitanda.sources.csv import write_csv
from quitanda.sources.parquet import store


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_table_file(text: str) -> tuple[str, str]:
    table, _, file = text.partition("=")
    if not file:
        raise argparse.ArgumentTypeError("expected TABLE=FILE")
    return table, file


def _add_export_arguments(parser: argparse.ArgumentParser, output: str) -> None:
    parser.add_argument("input", help="the folder of the exports")
    parser.add_argument("output", help=output)
    parser.add_argument(
        "--file",
        type=_parse_table_file,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="read a table from this file, folder or wildcard instead of TABLE.csv",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quitanda", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", help="turn eight CSV exports into thirteen CSV reports"
    )
    run_parser.set_defaults(action=_run)
    _add_export_arguments(run_parser, output="the folder for the reports")
    run_parser.add_argument(
        "--tables", help="also store the cleaned and enriched tables in this folder"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="store the CSV exports as Parquet tables"
    )
    ingest_parser.set_defaults(action=_ingest)
    _add_export_arguments(ingest_parser, output="the folder for the tables")

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of Parquet tables"
    )
    query_parser.set_defaults(action=_query)
    query_parser.add_argument("name", help="a name that the list command prints")
    query_parser.add_argument("tables", help="the folder of the raw tables")
    query_parser.add_argument(
        "--output", help="write the result to OUTPUT/NAME instead of previewing it"
    )
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    query_parser.add_argument(
        "--folder", help="where a query that stores tables or state keeps them"
    )

    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "--rules",
            type=_load_rules_file,
            default=Rules(),
            help="a JSON file of rules to change",
        )
    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)
    return parser


def _run(options: argparse.Namespace) -> None:
    reports = run_job(
        build_session(),
        options.input,
        options.output,
        rules=options.rules,
        file_names=dict(options.file),
        tables_folder=options.tables,
    )
    for name in reports:
        print(posixpath.join(options.output, f"{name}.csv"))


def _ingest(options: argparse.Namespace) -> None:
    profile = ingest(build_session(), options.input, options.output, dict(options.file))
    print(
        profile.orderBy("table_name", "column_name").toPandas().to_string(index=False)
    )


def _query(options: argparse.Namespace) -> None:
    query = find_queries().get(options.name)
    if query is None:
        raise InputError(
            f"There is no query named {options.name}; the list command shows them"
        )
    if options.folder and "folder" not in inspect.signature(query).parameters:
        raise InputError(f"{options.name} stores nothing, so it takes no --folder")
    spark = build_session()
    market = Marketplace.from_parquet(spark, options.tables, options.rules)
    result = (
        query(spark, market, folder=options.folder)
        if options.folder
        else query(spark, market)
    )
    if options.output is None:
        result.show(50, truncate=60)
    else:
        write = write_csv if options.format == "csv" else store
        write(result, f"{options.output}/{options.name}", "query")


def _list(options: argparse.Namespace) -> None:
    for name, query in find_queries().items():
        summary = " ".join(inspect.getdoc(query).split("\n\n")[0].split())
        print(f"{name:30}{summary}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(argv)
    try:
        options.action(options)
    except (InputError, FileExistsError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
