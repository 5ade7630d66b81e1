"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.catalog import find_queries
from tillhouse.functions.text import LATIN_1
from tillhouse.plans.daily import STAGES, SourceKind, run_daily
from tillhouse.plans.dashboard import export_dashboard, refresh_dashboard
from tillhouse.plans.maintenance import MAX_FOLDERS, adopt, compact
from tillhouse.plans.relational import fetch_tables
from tillhouse.session import build_session
from tillhouse.sources.database import CONNECTIONS
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_warehouse
from tillhouse.sources.warehouse import is_jdbc_url, open_warehouse
from tillhouse.streaming.loading import load_landing_folder


def _load_existing_tables(
    location: str, connections: int = CONNECTIONS, fetch: bool = False
) -> Mapping[str, DataFrame]:
    warehouse = open_warehouse(build_session(), location, connections)
    tables = (
        fetch_tables(warehouse)
        if fetch and is_jdbc_url(location)
        else warehouse.tables()
    )
    if not tables:
        raise SystemExit(
            "tillhouse: that warehouse has no tables; check its location, or load it first"
        )
    return tables


def _open_existing_store(location: str) -> TableStore:
    if is_jdbc_url(location):
        raise SystemExit("tillhouse: this works only on a warehouse in a folder")
    _load_existing_tables(location)
    return TableStore(build_session(), location)


def _daily(args: argparse.Namespace) -> None:
    """Extract, clean and load CSV files."""
    options = (
        args.encoding,
        SourceKind(args.kind),
        args.stage or STAGES,
        args.view,
        args.connections,
    )
    run_daily(build_session(), args.source, args.work_dir, args.warehouse, *options)


def _landing(args: argparse.Namespace) -> None:
    """Load the CSV files that are new in a landing folder."""
    warehouse = open_warehouse(build_session(), args.warehouse, args.connections)
    load_landing_folder(
        args.source,
        warehouse,
        args.work_dir,
        args.encoding,
        args.files_per_batch,
        args.poll_seconds,
    )


def _dashboard(args: argparse.Namespace) -> None:
    """Export the ten dashboard series as JSON."""
    if args.incremental:
        refresh_dashboard(
            _open_existing_store(args.warehouse), args.work_dir, args.view
        )
    else:
        export_dashboard(
            _load_existing_tables(args.warehouse, args.connections, fetch=True),
            args.work_dir,
            args.view,
        )


def _adopt(args: argparse.Namespace) -> None:
    """Initialize a warehouse from the tables of an existing one."""
    spark, source = build_session(), args.source
    tables = (
        _load_existing_tables(source, args.connections)
        if is_jdbc_url(source)
        else read_warehouse(spark, source)
    )
    adopt(tables, open_warehouse(spark, args.warehouse, args.connections))


def _compact(args: argparse.Namespace) -> None:
    """Compact the small folders created by incremental loads."""
    for table_name in compact(_open_existing_store(args.warehouse), args.max_folders):
        print(f"compacted {table_name}")


def _query(args: argparse.Namespace) -> None:
    """Run a query on a data folder or a Parquet warehouse."""
    _write_or_show(find_queries()[args.name](build_session(), args.data_dir), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of a warehouse."""
    for table_name, df in _load_existing_tables(
        args.warehouse, args.connections
    ).items():
        df.createOrReplaceTempView(table_name)
    _write_or_show(build_session().sql(args.statement), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _list(_args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_cmd = add_command("daily", _daily)
    landing_cmd = add_command("landing", _landing)
    dashboard_cmd = add_command("dashboard", _dashboard)
    adopt_cmd = add_command("adopt", _adopt)
    compact_cmd = add_command("compact", _compact)
    query_cmd = add_command("query", _query)
    sql_cmd = add_command("sql", _sql)
    add_command("list", _list)

    for cmd in (daily_cmd, landing_cmd):
        cmd.add_argument("--source", required=True, help="where the CSV files are")
        cmd.add_argument(
            "--encoding",
            default=LATIN_1,
            help="latin-1 (default), windows-1252 or utf-8",
        )
    for cmd in (daily_cmd, landing_cmd, dashboard_cmd, adopt_cmd, sql_cmd):
        cmd.add_argument(
            "--warehouse", required=True, help="a folder or a jdbc: address"
        )
        cmd.add_argument(
            "--connections",
            type=int,
            default=CONNECTIONS,
            help="database connections per table",
        )
    for cmd in (daily_cmd, dashboard_cmd):
        cmd.add_argument(
            "--view",
            help="a catalog view to point at the staged lines or the export of this run",
        )
    for cmd in (daily_cmd, landing_cmd, dashboard_cmd):
        cmd.add_argument(
            "--work-dir",
            required=True,
            help="where the job keeps its outputs and reports",
        )
    for cmd in (query_cmd, sql_cmd):
        cmd.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")

    daily_cmd.add_argument(
        "--kind",
        choices=[kind.value for kind in SourceKind],
        default=SourceKind.DELIVERIES.value,
        help="small files in a folder (default) or a Parquet archive, or large files, read whole or split",
    )
    daily_cmd.add_argument(
        "--stage",
        choices=STAGES,
        action="append",
        help="run only this stage; may be repeated",
    )
    landing_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="load at most this many files at a time, in name order",
    )
    landing_cmd.add_argument(
        "--poll-seconds",
        type=int,
        help="keep watching, instead of stopping once caught up",
    )
    dashboard_cmd.add_argument(
        "--incremental", action="store_true", help="sum only new facts (folders only)"
    )
    adopt_cmd.add_argument(
        "--source", required=True, help="a data folder or a jdbc: address"
    )
    compact_cmd.add_argument("--warehouse", required=True, help="a folder")
    compact_cmd.add_argument(
        "--max-folders", type=int, default=MAX_FOLDERS, help="small folders to tolerate"
    )
    query_cmd.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query_cmd.add_argument(
        "--data-dir", required=True, help="a data folder or a warehouse folder"
    )
    sql_cmd.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(args)
