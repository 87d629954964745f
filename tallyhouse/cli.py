"""Load, model and check consumer-goods sales on Spark. Exits with 1 if a load is refused or a rule fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.listing import discover_jobs
from tallyhouse.operators.cleaning import MissingColumnsError
from tallyhouse.plans import models, refresh, withdrawal
from tallyhouse.quality.admission import RefusedLoad
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.quality.rules import STAGING_RULES
from tallyhouse.schemas import SHEETS
from tallyhouse.session import start_session
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.workbooks import read_workbook_files
from tallyhouse.storage.warehouse import RAW, Warehouse

log = logging.getLogger("tallyhouse")


def _get_warehouse(spark: SparkSession, given: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, given.prefix)


def _refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    extracts = Extracts(spark, given.input)
    warehouse = _get_warehouse(spark, given)
    if given.workbooks:
        files = read_workbook_files(spark, given.input)
        return refresh.refresh_from_workbooks(
            files, warehouse, given.run_at, report_only=given.report_only
        )
    options = {"date_format": given.date_format, "report_only": given.report_only}
    if delivery_date := given.delivery:
        sheets = extracts.delivery(delivery_date)
        return refresh.refresh_from_delivery(
            sheets, warehouse, given.run_at, delivered_on=delivery_date, **options
        )
    return refresh.refresh(extracts.sheets(), warehouse, given.run_at, **options)


def _withdraw(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return withdrawal.withdraw_delivery(
        given.day,
        Extracts(spark, given.input),
        _get_warehouse(spark, given),
        given.run_at,
    )


def _build(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return models.describe_models(
        models.build_models(_get_warehouse(spark, given), given.run_at)
    )


def _check(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, given)
    if given.staging_only:
        staging_models = models.read_staging_models(warehouse)
        return refresh.check_models(
            staging_models, warehouse, STAGING_RULES, report_only=given.report_only
        )
    return refresh.check_models(
        models.read_published_models(warehouse),
        warehouse,
        report_only=given.report_only,
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, given)
    models.read_published_models(warehouse)
    for sheet in SHEETS:
        warehouse.read_table(RAW, sheet.raw_table)
    return spark.sql(given.sql)


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    parameters = dict(given.set)
    if given.warehouse:
        parameters["warehouse"] = _get_warehouse(spark, given)
    return discover_jobs()[given.job](spark, given.input, **parameters)


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as JSON, an ISO date or an ISO timestamp and falling back to a string."""
    name, raw_value = assignment.split("=", 1)
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    def add_command(
        name: str, action, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the warehouse"
        )
        subparser.add_argument(
            "--prefix", default="", help="prefix of its namespaces in the catalog"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "load what arrived, rebuild the models and check them"
    )
    refresh_parser.add_argument(
        "input", help="folder of the input; by default its six sheet tables are loaded"
    )
    source_group = refresh_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--workbooks", action="store_true", help="load its workbook files"
    )
    source_group.add_argument(
        "--delivery",
        type=date.fromisoformat,
        metavar="DAY",
        help="load its delivery of that day",
    )
    refresh_parser.add_argument(
        "--date-format",
        help="format of dates that tables hold as text, such as dd/MM/yyyy",
    )

    withdraw_parser = add_command(
        "withdraw",
        _withdraw,
        "take one day's delivery back out and republish the models",
    )
    withdraw_parser.add_argument("input", help="folder of the deliveries")
    withdraw_parser.add_argument("day", type=date.fromisoformat)

    build_parser = add_command(
        "build", _build, "rebuild the models from the stored raw tables"
    )
    check_parser = add_command(
        "check", _check, "evaluate the rules on the stored models"
    )
    check_parser.add_argument(
        "--staging-only", action="store_true", help="leave out the marts and gold views"
    )
    for subparser in (refresh_parser, withdraw_parser, build_parser):
        subparser.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            help="instant to stamp on rows; default now",
        )
    for subparser in (refresh_parser, check_parser):
        subparser.add_argument(
            "--report-only", action="store_true", help="succeed even if rules fail"
        )

    add_command(
        "query", _query, "run SQL on the raw tables and published models"
    ).add_argument("sql")

    run_parser = add_command("run", _run, "run one job", needs_warehouse=False)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("input", help="folder of the input tables")
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or start_session(), args)
    except (MissingColumnsError, RefusedLoad, DataQualityError) as exc:
        log.error("%s", exc)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
    return 0
