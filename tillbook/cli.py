"""Run the warehouse's jobs from a shell or from any scheduler. A failed job exits with a non-zero status."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook.functions.dates import MONTH_FIRST, YEAR_FIRST
from tillbook.plans.backfill import backfill
from tillbook.plans.daily import DailyRun
from tillbook.plans.incremental import IncrementalLoad
from tillbook.plans.load import load_run
from tillbook.plans.privacy import anonymise
from tillbook.plans.progress import Progress, RetryPolicy
from tillbook.plans.publish import first_fill, publish, publish_run
from tillbook.quality.integrity import count_constraint_violations
from tillbook.reports.runs import control_totals, summarise_tables
from tillbook.reports.standard import write_reports
from tillbook.schemas import DEFAULT_PRIORITY, DEFAULT_REJECT_TABLE
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.exports import parse_from_disk, read_export
from tillbook.sources.feeds import DAILY, FEEDS, HISTORY, Feed
from tillbook.sources.tables import read_tables
from tillbook.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 100

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def _show(summary: DataFrame) -> None:
    sorted_summary = summary.orderBy(
        summary["process_date"].desc_nulls_first(), "table_name"
    )
    sorted_summary.show(MAX_DISPLAY_ROWS, truncate=False)


def _read_warehouse_tables(warehouse: Warehouse) -> list[DataFrame]:
    return [
        table.read()
        for table in (warehouse.sales, warehouse.returns, warehouse.products)
    ]


def _feed_paths(args: argparse.Namespace) -> dict[Feed, str]:
    def apply_date_formats(feed: Feed) -> Feed:
        return (
            replace(feed, date_shapes=(YEAR_FIRST, MONTH_FIRST))
            if feed.source in args.month_first
            else feed
        )

    return {
        apply_date_formats(DAILY): args.daily,
        apply_date_formats(HISTORY): args.history,
    }


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create any missing warehouse tables."""
    table_names = (
        ("dw_sales", "dw_returns", "dw_products", "dw_rejects")
        if args.import_from
        else ()
    )
    _show(
        summarise_tables(
            warehouse.create(
                *read_tables(warehouse.spark, args.import_from, *table_names)
            )
        )
    )


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Extract both feeds, transform them and load the warehouse."""
    inputs = {
        feed: read_export(warehouse.spark, path, feed)
        for feed, path in _feed_paths(args).items()
    }
    run = DailyRun(
        warehouse.spark,
        args.date,
        inputs,
        work_dir=args.work,
        warehouse_dir=warehouse.root,
        priority_source=args.priority_source,
        reject_table=args.reject_table,
        retries=RetryPolicy(pause_seconds=args.retry_pause),
    )
    _show(control_totals(run.execute(resume=not args.from_start)))


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally load the delivered files that have not been processed yet."""
    paths = _feed_paths(args)
    daily, history = (
        read_deliveries(warehouse.spark, path, feed) for feed, path in paths.items()
    )
    job = IncrementalLoad(
        warehouse, args.work, args.priority_source, list(paths), parse_from_disk
    )
    job.run(daily.union(history), args.date)
    _show(control_totals(warehouse))


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the pending catalog entries, sales and returns for one run."""
    load_run(warehouse, args.waiting, args.date)
    _show(control_totals(warehouse))


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the pending sales and returns of missed runs."""
    pending = read_tables(
        warehouse.spark, args.waiting, "pending_sales", "pending_returns"
    )
    backfill(
        warehouse.create(),
        *pending,
        Progress(warehouse.spark, f"{args.work}/backfill"),
        args.until,
    )
    _show(control_totals(warehouse))


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back one run by deleting all data it wrote."""
    warehouse.withdraw_run(args.date)
    _show(summarise_tables(warehouse))


def _reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write and print the eight standard reports."""
    for name, report in write_reports(
        *_read_warehouse_tables(warehouse), args.output
    ).items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables, and write the result or print its first rows."""
    warehouse.register_views()
    result = warehouse.spark.sql(args.query)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _audit(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Validate stored rows against the table constraints, and exit with status 1 on any violation."""
    results = count_constraint_violations(
        *_read_warehouse_tables(warehouse), warehouse.rejects.read()
    ).collect()
    for table_name, rule, violation_count in results:
        print(f"{table_name:20}{rule:16}{violation_count}")
    return int(any(row.broken_rows for row in results))


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the sales, returns and products tables in a relational database, in full or for one run."""
    options = (
        json.loads(args.options_file.read_text(encoding="utf-8"))
        if args.options_file
        else {}
    )
    database = Database(warehouse.spark, args.url, options)
    tables = _read_warehouse_tables(warehouse)
    if args.date:
        first_fill(database, *tables)
        publish_run(database, args.date, *tables)
    else:
        publish(database, *tables)


def _anonymise(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a copy of the warehouse with inactive customers' IDs removed."""
    sales, returns, products = _read_warehouse_tables(warehouse)
    target = Warehouse(warehouse.spark, args.output, args.reject_table)
    _show(
        summarise_tables(
            anonymise(
                sales, returns, warehouse.rejects.read(), target, args.cutoff, products
            )
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Command) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        subparser.add_argument(
            "--reject-table", default=DEFAULT_REJECT_TABLE, help="the reject log's name"
        )
        return subparser.add_argument

    add_arg = add_command("init", _init)
    add_arg("--import-from", help="a data folder whose dw_ tables fill the new ones")

    add_arg = add_command("run", _run)
    add_arg(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    add_arg(
        "--daily", required=True, help="the daily feed's CSV file, folder or pattern"
    )
    add_arg(
        "--history",
        required=True,
        help="the history feed's CSV file, folder or pattern",
    )
    add_arg(
        "--work",
        required=True,
        help="a folder for staged data, curated data and finished steps",
    )
    sources = [feed.source for feed in FEEDS]
    add_arg(
        "--priority-source",
        choices=sources,
        default=DEFAULT_PRIORITY,
        help="the source whose lines win",
    )
    add_arg(
        "--month-first",
        choices=sources,
        nargs="+",
        default=[],
        help="the sources that write m/d/yyyy",
    )
    add_arg(
        "--retry-pause",
        type=float,
        default=120,
        help="seconds before a failed step is tried again",
    )
    add_arg(
        "--from-start",
        action="store_true",
        help="redo the finished steps of a run that stopped",
    )

    add_arg = add_command("update", _update)
    add_arg(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    add_arg(
        "--daily",
        required=True,
        help="the folder or pattern of the daily feed's deliveries",
    )
    add_arg(
        "--history",
        required=True,
        help="the folder or pattern of the history feed's deliveries",
    )
    add_arg(
        "--work",
        required=True,
        help="a lasting folder for the record of files, winning lines and votes",
    )
    add_arg(
        "--priority-source",
        choices=sources,
        default=DEFAULT_PRIORITY,
        help="the source whose lines win",
    )
    add_arg(
        "--month-first",
        choices=sources,
        nargs="+",
        default=[],
        help="the sources that write m/d/yyyy",
    )

    add_arg = add_command("load", _load)
    add_arg(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    add_arg(
        "--waiting",
        required=True,
        help="a data folder with catalog_feed and the two pending_ tables",
    )

    add_arg = add_command("backfill", _backfill)
    add_arg(
        "--waiting",
        required=True,
        help="a data folder with pending_sales and pending_returns",
    )
    add_arg("--work", required=True, help="a folder for the record of finished dates")
    add_arg(
        "--until",
        type=date.fromisoformat,
        default=date.max,
        help="the last run date to load",
    )

    add_arg = add_command("withdraw", _withdraw)
    add_arg(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )

    add_arg = add_command("reports", _reports)
    add_arg(
        "--output",
        required=True,
        help="a folder that gets one Parquet dataset per report",
    )

    add_arg = add_command("sql", _sql)
    add_arg(
        "query", help="a statement over sales, returns, products and the reject log"
    )
    add_arg("--output", help="a new folder that gets the whole result as Parquet")

    add_command("audit", _audit)

    add_arg = add_command("publish", _publish)
    add_arg("--url", required=True, help="the database's JDBC address")
    add_arg(
        "--date",
        type=date.fromisoformat,
        help="send only the facts of this run date, and the catalog",
    )
    add_arg(
        "--options-file",
        type=Path,
        help="a JSON object of JDBC options, such as user and password",
    )

    add_arg = add_command("anonymise", _anonymise)
    add_arg(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="who has no fact since then has lapsed",
    )
    add_arg("--output", required=True, help="the root folder of the new warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    return (
        args.action(Warehouse(build_session(), args.warehouse, args.reject_table), args)
        or 0
    )
