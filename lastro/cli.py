"""Run the warehouse of an investment-advisory office. The exit status is 1 if a step failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.catalog import get_all_queries
from lastro.feeds import FEEDS
from lastro.plans.backup import copies
from lastro.plans.backup.restore import control_totals, restore
from lastro.plans.backup.run import back_up
from lastro.plans.loading import history, inboxes, loader, setup
from lastro.plans.reports import stored
from lastro.plans.reports.views import publish_views
from lastro.runtime import start_session
from lastro.sources.tables import Tables
from lastro.sources.warehouse import Warehouse
from lastro.sources.xlsx_export import SHEET_ROWS
from lastro.streaming import report_files

_FEEDS_BY_KIND = {feed.kind: feed for feed in FEEDS}
_MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    return args.action(start_session(f"lastro {args.command}", args.conf), args) or 0


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that are absent and publish the views."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.create_tables(warehouse, Tables(spark, args.source) if args.source else None)
    publish_views(warehouse, args.database)
    _show(setup.summarize_tables(warehouse).orderBy(1, 2))


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the newest report of each kind and publish the views."""
    if args.landing:
        inbox = inboxes.LandingFolderSource(spark, args.landing)
    else:
        inbox = inboxes.RawTableSource(Tables(spark, args.raw))
    warehouse = _open(spark, args.warehouse)
    outcomes = loader.load_newest(
        warehouse, inbox, [f for f in FEEDS if f.kind in args.kinds]
    )
    publish_views(warehouse, args.database)
    return _report(spark, outcomes)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the newest delivery of every month that is not loaded yet."""
    return _report(
        spark, loader.backfill(_open(spark, args.warehouse), Tables(spark, args.raw))
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load every delivery that is not in the log yet, in order of arrival."""
    warehouse = _open(spark, args.warehouse)
    statuses = history.load_in_order(warehouse, Tables(spark, args.raw))
    _show(history.read_numbered_runs(warehouse).orderBy("run_number", ascending=False))
    return int(loader.FAILED in statuses)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all workbooks that are new or rewritten since the last run, or keep doing so."""
    report_files.watch(Warehouse(spark, args.warehouse), args.landing, args.every)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored reports up to date and show the figures that changed."""
    _show(stored.refresh(_open(spark, args.warehouse)))


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the facts by month, advisor and date."""
    warehouse = _open(spark, args.warehouse)
    setup.cluster_facts(warehouse, warehouse)


def _backup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy every table, whole and by day."""
    summary = back_up(
        Tables(spark, args.warehouse), args.backup, args.format, args.sheet_rows
    )
    _show(summary)
    return int(not summary.filter("errors > 0").isEmpty())


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace tables by their backup, all of them or none, and publish the views."""
    warehouse = Warehouse(spark, args.warehouse)
    restore(warehouse, args.backup, args.format, args.tables, full_only=args.full_only)
    setup.create_tables(warehouse)
    publish_views(warehouse, args.database)
    _show(control_totals(warehouse).orderBy(1, 2))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement over the tables and the views vw_aai, vw_escritorio and vw_clientes."""
    publish_views(Tables(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.save)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries that the list command shows."""
    query = get_all_queries()[args.name]
    _, _, *known = inspect.signature(query).parameters.values()
    defaults = {option.name: option.default for option in known}
    if unknown := dict(args.set).keys() - defaults.keys():
        raise SystemExit(
            f"{args.name} has no option {sorted(unknown)}; it has {list(defaults)}"
        )
    options = {
        name: _parse_option_value(defaults[name], text) for name, text in args.set
    }
    _write_or_show(query(spark, args.warehouse, **options), args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lastro", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "KEY=VALUE"}

    def command(action: Callable) -> argparse.ArgumentParser:
        about = action.__doc__
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=about, description=about
        )
        sub.add_argument("warehouse", help="the folder of tables")
        sub.add_argument("--conf", **pairs, help="a Spark setting")
        sub.set_defaults(action=action)
        return sub

    init = command(_init)
    init.add_argument(
        "--source", help="a folder of Parquet tables to take the rows from"
    )

    load = command(_load)
    received = load.add_mutually_exclusive_group(required=True)
    received.add_argument("--landing", help="a folder of xlsx reports")
    received.add_argument("--raw", help="a folder of raw_<kind> tables")
    load.add_argument(
        "--kinds", nargs="+", choices=_FEEDS_BY_KIND, default=list(_FEEDS_BY_KIND)
    )

    for sub in (command(_backfill), command(_replay)):
        sub.add_argument("raw", help="a folder of raw_<kind> tables")

    watch = command(_watch)
    watch.add_argument("landing", help="a folder of xlsx reports")
    watch.add_argument(
        "--every", help="keep running and poll at this interval, as in '5 minutes'"
    )

    command(_refresh)
    command(_cluster)

    backup = command(_backup)
    restoring = command(_restore)
    for sub in (backup, restoring):
        sub.add_argument("backup", help="the backup folder")
        sub.add_argument("--format", choices=copies.FORMATS, default="parquet")
    backup.add_argument(
        "--sheet-rows", type=int, default=SHEET_ROWS, help="rows per full workbook"
    )
    restoring.add_argument(
        "--tables", nargs="+", default=[], help="by default all of the backup"
    )
    restoring.add_argument(
        "--full-only", action="store_true", help="ignore the daily copies"
    )
    for sub in (init, load, restoring):
        sub.add_argument(
            "--database", help="the catalog database in which to store the views"
        )

    sql, query = command(_sql), command(_query)
    sql.add_argument("statement")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--set", **pairs, help="an option of the query, as in threshold=500000"
    )
    for sub in (sql, query):
        sub.add_argument("--save", help="write the result to this new Parquet folder")
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_option_value(default: object, text: str) -> object:
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return text if default is None else type(default)(text)


def _open(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    setup.create_tables(warehouse)
    return warehouse


def _report(spark: SparkSession, outcomes: Sequence[loader.Outcome]) -> int:
    _show(loader.outcome_frame(spark, outcomes))
    return int(any(outcome.status == loader.FAILED for outcome in outcomes))


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
