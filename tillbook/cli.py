"""The command line: ``python -m tillbook --help``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import DatabaseError, InputError, TillbookError
from tillbook.jobs import compaction, reporting, sales_load
from tillbook.jobs.delivery_load import run_delivery_load
from tillbook.jobs.sales_load import InputPaths
from tillbook.operators.validation import Limits
from tillbook.plans.directory import named_queries
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.delivery_folder import read_delivery_folder
from tillbook.sources.sales_table import monthly_sales_table, read_sales_table
from tillbook.sources.tables import replace_table, require_path

log = logging.getLogger(__name__)

# The first kind that fits an error gives the exit status; 2 is also what a usage error gives.
EXIT_STATUS = {InputError: 3, DatabaseError: 4, TillbookError: 2}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, clean, enrich and store an extract, then publish its reports and audit."""
    paths = InputPaths(
        args.sales,
        args.products,
        args.stores,
        args.format,
        args.date_format,
        args.recover,
    )
    return sales_load.run_sales_load(
        spark, paths, args.output, _limits_from_args(args)
    ).audit


def load_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the same load on a folder of sales*.csv, products*.csv and stores*.csv files."""
    records = read_delivery_folder(spark, args.folder)
    return run_delivery_load(
        records, args.output, _limits_from_args(args), args.strict
    ).audit


def load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a table of a JDBC database by a stored sales table."""
    database = Database(args.url, max_connections=args.connections)
    return sales_load.load_database(
        read_sales_table(spark, args.table), database, args.name
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the files of a sales table that a stream has loaded, while the stream rests."""
    require_path(spark, f"{args.table}/versions")
    table = monthly_sales_table(spark, args.table)
    compaction.compact(table, args.max_file_rows)
    return compaction.summarize_months(table).orderBy("month")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the reports of a stored sales table."""
    return reporting.publish_reports(spark, args.table, args.output)["headline_figures"]


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a SQL query over a stored sales table."""
    result = reporting.query_table(spark, args.table, args.statement, args.name)
    return replace_table(result, f"{args.output}/result") if args.output else result


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of the chain's tables."""
    function = named_queries()[args.name]
    stores_tables = "output_dir" in inspect.signature(function).parameters
    options = {"output_dir": args.output} if stores_tables else {}
    result = function(spark, args.data, **options)
    return replace_table(result, f"{args.output}/result") if args.output else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the start of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args).show(args.rows, truncate=40)
    except TillbookError as error:
        log.error("%s: %s", type(error).__name__, error)
        return next(
            status for kind, status in EXIT_STATUS.items() if isinstance(error, kind)
        )
    return 0


def _limits_from_args(args: argparse.Namespace) -> Limits:
    return Limits(args.max_amount, args.max_quantity, args.min_quantity, args.run_date)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--log-file", help="append the log here instead of standard error"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for option in required:
            options.add_argument(option, required=True)
        return options

    options = add(load, "--sales", "--products", "--stores", "--output")
    options.add_argument("--format", choices=sales_load.INPUT_FORMATS, default="csv")
    options.add_argument(
        "--date-format", help="pattern of the sale dates, if not yyyy-MM-dd"
    )
    options.add_argument(
        "--recover", action="store_true", help="mend misspelled ids and dates"
    )
    _add_limit_arguments(options)

    options = add(load_deliveries, "--folder", "--output")
    options.add_argument(
        "--strict", action="store_true", help="stop at a bad file or record"
    )
    _add_limit_arguments(options)

    options = add(load_database, "--table", "--url")
    options.add_argument(
        "--name", default=reporting.SALES_TABLE, help="table in the database"
    )
    options.add_argument("--connections", type=int, default=Database.max_connections)

    options = add(compact, "--table")
    options.add_argument("--max-file-rows", type=int, default=compaction.MAX_FILE_ROWS)

    add(report, "--table", "--output")

    options = add(sql, "--table")
    options.add_argument("statement")
    options.add_argument(
        "--name", default=reporting.SALES_TABLE, help="table in the statement"
    )
    options.add_argument("--output", help="folder for the whole result")

    options = add(query, "--data")
    options.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="%(choices)s"
    )
    options.add_argument(
        "--output", help="folder for the whole result and any stored tables"
    )
    return parser


def _add_limit_arguments(options: argparse.ArgumentParser) -> None:
    usual = Limits()
    options.add_argument("--max-amount", type=float, default=usual.max_amount)
    options.add_argument("--max-quantity", type=float, default=usual.max_quantity)
    options.add_argument("--min-quantity", type=float, default=usual.min_quantity)
    options.add_argument(
        "--run-date", type=datetime.date.fromisoformat, default=usual.run_date
    )
