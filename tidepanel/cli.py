"""Stock liquidity factors and asset-pricing research on Apache Spark."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidepanel.columns import MissingColumnsError
from tidepanel.jobs.deliveries import DeliveryOrderError, MarketStore
from tidepanel.jobs.export import (
    FactorMode,
    export_folder,
    export_rows,
    get_export_path,
)
from tidepanel.jobs.ingest import InvalidDateError
from tidepanel.plans import catalog
from tidepanel.plans.inputs import MarketData
from tidepanel.session import build_session
from tidepanel.sinks.snapshot import published_files, save, superseded_runs
from tidepanel.sinks.table import Table
from tidepanel.sources.folders import read_folder
from tidepanel.sources.tables import read_table
from tidepanel.sources.workbooks import TRADE_PREFIX
from tidepanel.streaming.watch import FolderWatcher

_INPUT_ERRORS = (
    DeliveryOrderError,
    FileExistsError,
    FileNotFoundError,
    InvalidDateError,
    MissingColumnsError,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except _INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidepanel", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    export = add_command("export", _export)
    source_group = export.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--workbooks", help="folder with trade and capital workbooks"
    )
    source_group.add_argument(
        "--data", help="folder with the tables trade_rows and capital_rows"
    )
    export.add_argument(
        "--output", required=True, help="folder for the CSV and the side tables"
    )
    export.add_argument(
        "--prefix", default=TRADE_PREFIX, help="how trade workbook names start"
    )
    export.add_argument(
        "--mode", choices=[mode.value for mode in FactorMode], default="corrected"
    )
    export.add_argument("--strict", action="store_true", help="fail on an invalid date")
    export.add_argument(
        "--missing-as-zero", action="store_true", help="write 0 for null factors"
    )
    export.add_argument(
        "--capital-file", help="the one capital workbook, relative to --workbooks"
    )
    export.add_argument(
        "--extra-columns", action="store_true", help="keep them in the snapshot"
    )

    receive = add_command("receive", _receive)
    receive.add_argument(
        "--workbooks", required=True, help="folder with one delivery's workbooks"
    )
    receive.add_argument(
        "--number", required=True, type=int, help="rises with each delivery"
    )
    receive.add_argument("--output", required=True, help="folder of the stored tables")
    receive.add_argument(
        "--data", help="folder with the archive that new tables start from"
    )
    receive.add_argument(
        "--prefix", default=TRADE_PREFIX, help="how trade workbook names start"
    )
    receive.add_argument(
        "--strict", action="store_true", help="fail on an invalid date"
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--workbooks", required=True, help="folder in which workbooks arrive"
    )
    watch.add_argument(
        "--output", required=True, help="folder for the tables and the progress"
    )
    watch.add_argument(
        "--prefix", default=TRADE_PREFIX, help="how trade workbook names start"
    )
    watch.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )

    add_command("list", _list)
    query = add_command("query", _query)
    query.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument(
        "--output", help="store the result in this folder instead of showing it"
    )

    locate = add_command("locate", _locate)
    locate.add_argument(
        "table", help="path of a result, or of a table that receive or watch keeps"
    )
    locate.add_argument(
        "--superseded", action="store_true", help="those no longer in use instead"
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.local)


def _export(options: argparse.Namespace) -> None:
    """Compute the five liquidity factors, write them as CSV and print the CSV's folder."""
    spark = _create_session(options)
    export_kwargs = {
        name: getattr(options, name) for name in ("mode", "strict", "missing_as_zero")
    }
    if options.workbooks:
        export_kwargs |= {
            "capital_file": options.capital_file,
            "extra_columns": options.extra_columns,
        }
        export_folder(
            spark, options.workbooks, options.output, options.prefix, **export_kwargs
        )
    else:
        input_dfs = [
            read_table(spark, options.data, name)
            for name in ("trade_rows", "capital_rows")
        ]
        export_rows(*input_dfs, options.output, **export_kwargs)
    print(get_export_path(options.output))


def _receive(options: argparse.Namespace) -> None:
    """Merge a delivery into stored trades and factors, and count the factor rows by status."""
    spark = _create_session(options)
    store = MarketStore(spark, options.output)
    if options.data:
        archive = MarketData(spark, options.data)
        store.initialise(archive.trades, archive.changes)
    files_df = read_folder(spark, options.workbooks)
    report_df = store.receive(files_df, options.number, options.prefix, options.strict)
    for status, count in sorted(report_df.groupBy("status").count().collect()):
        print(status, count)


def _watch(options: argparse.Namespace) -> None:
    """Incrementally load new trade workbooks from a folder."""
    watcher = FolderWatcher(
        _create_session(options), options.workbooks, options.output, options.prefix
    )
    if options.interval:
        watcher.start(options.interval).awaitTermination()
    else:
        watcher.catch_up()


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalog.queries().items():
        print(f"{name:32}{query.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = catalog.queries()[options.name]
    output_args = [options.output] if catalog.writes_tables(query) else []
    result_df = query(_create_session(options), options.data, *output_args)
    if options.output:
        save(result_df, options.output, f"{options.name}_result")
    else:
        result_df.show()


def _locate(options: argparse.Namespace) -> None:
    """Print a result's data files or a stored table's current data folders."""
    table = Table(_create_session(options), options.table)
    if table.exists():
        paths = table.superseded() if options.superseded else table.folders()
    else:
        # Raises if the result is incomplete, as an earlier run may then be the only complete copy.
        current_files = published_files(table.spark, table.path)
        paths = (
            superseded_runs(table.spark, table.path)
            if options.superseded
            else current_files
        )
    for path in paths:
        print(path)
