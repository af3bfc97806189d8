"""Run the order analytics jobs. Paths can point to any location that Spark can read or write."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marginlens.customers import queries as customer_queries
from marginlens.customers.segments import segment_customers
from marginlens.estimates import queries as estimate_queries
from marginlens.models import queries as model_queries
from marginlens.orders import queries as order_queries
from marginlens.orders.lookup import MONTHLY_LAYOUT
from marginlens.plans import csv_reports, datasets, ingest, maintained
from marginlens.plans import queries as plan_queries
from marginlens.plans.export import EXTRACTS, export_extracts
from marginlens.plans.order_store import OrderStore
from marginlens.sales import queries as sales_queries
from marginlens.session import build_session, local_session
from marginlens.sources.csv_lines import CsvFolder
from marginlens.sources.tables import read_table, stream_table
from marginlens.sources.warehouse import HOME_CONFIG_KEY, Warehouse
from marginlens.streaming import monitors
from marginlens.streaming import orders as live
from marginlens.streaming import queries as stream_queries
from marginlens.streaming.csv_folder import build_csv_load_job
from marginlens.streaming.job import JobChain, StreamJob

QUERY_MODULES = (
    order_queries,
    sales_queries,
    customer_queries,
    estimate_queries,
    model_queries,
    plan_queries,
    stream_queries,
)
QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
CSV_REPORTS = {
    "discounts": csv_reports.discount_report,
    "segments": csv_reports.segment_report,
}
STREAMS = (
    "clean-orders",
    "reports",
    "daily-sales",
    "segment-sales",
    "quality",
    "corrected-orders",
)

ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query from `list-queries`",
    },
    "report": {"choices": CSV_REPORTS},
    "stream": {"choices": STREAMS},
    "records": {
        "choices": ("order_records", "order_feed"),
        "help": "the input table to take in",
    },
    "table": {"help": "a stored table"},
    "statement": {"help": "Spark SQL over the stored tables, by name"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--csv": {"required": True, "help": "the folder of CSV exports"},
    "--warehouse": {"required": True, "help": "the folder of this job's stored tables"},
    "--target": {"required": True, "help": "the folder for the extracts"},
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--follow": {
        "metavar": "INTERVAL",
        "help": "keep running, like '1 minute', instead of stopping when caught up",
    },
    "--batch-files": {
        "type": int,
        "default": 10_000,
        "help": "the most files that one commit takes in",
    },
}

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the named :data:`ARGUMENTS`."""

    def register(function: Command) -> Command:
        COMMANDS[function] = arguments
        return function

    return register


@register_command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name:31} {inspect.getdoc(function)}")


@register_command("name", "--data", "--output", "--rows")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query over the input tables."""
    _output_result(QUERIES[args.name](spark, args.data), args)


@register_command("--data", "--warehouse")
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all analysis datasets from the raw order table."""
    records = order_queries.raw_orders(spark, args.data)
    datasets.rebuild_all(Warehouse(spark, args.warehouse), records).show(truncate=False)


@register_command("--warehouse")
def rebuild_loaded(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all analysis datasets from the records ingested by load-csv."""
    warehouse = Warehouse(spark, args.warehouse)
    datasets.rebuild_all(warehouse, warehouse.read(ingest.RAW)).show(truncate=False)


@register_command("--warehouse", "--target")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the rebuilt datasets as CSV for a dashboard, overwriting the previous export, and print their paths."""
    export_extracts(Warehouse(spark, args.warehouse), args.target)
    for name in EXTRACTS:
        print(f"{name}\t{args.target}/{name}")


@register_command("--csv", "--warehouse", "--follow", "--batch-files")
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new CSV exports."""
    exports = CsvFolder(spark, args.csv)
    _run_stream(
        build_csv_load_job(
            Warehouse(spark, args.warehouse),
            exports,
            maxFilesPerTrigger=args.batch_files,
        ),
        args,
    )


@register_command("report", "--csv", "--warehouse", "--output", "--rows")
def csv_report(spark: SparkSession, args: Namespace) -> None:
    """Build and store the discount or segment report from CSV exports."""
    _output_result(
        CSV_REPORTS[args.report](
            Warehouse(spark, args.warehouse), CsvFolder(spark, args.csv)
        ),
        args,
    )


@register_command("records", "--data", "--warehouse")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge records into the stored orders and refresh the derived reports and customer features."""
    _order_store(spark, args).merge(read_table(spark, args.data, args.records))


@register_command("--data", "--warehouse")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply replacements and cancellations to the tables maintained by the merge command."""
    _order_store(spark, args).correct(read_table(spark, args.data, "order_corrections"))


@register_command("stream", "--data", "--warehouse", "--follow", "--batch-files")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the order feed into warehouse tables, resuming where the last run stopped."""

    def read_stream(table: str) -> DataFrame:
        return stream_table(
            spark, args.data, table, maxFilesPerTrigger=args.batch_files
        )

    def load_segments() -> DataFrame:
        return segment_customers(order_queries.read_orders(spark, args.data))

    warehouse = Warehouse(spark, args.warehouse)
    feed = read_stream("order_feed")
    job_factories = {
        "clean-orders": lambda: live.clean_orders(warehouse, feed),
        "reports": lambda: live.build_live_reports_chain(
            warehouse, feed, [live.discount_levels, live.customer_labels]
        ),
        "daily-sales": lambda: live.daily_sales(warehouse, feed),
        "segment-sales": lambda: live.segment_sales(warehouse, feed, load_segments),
        "quality": lambda: monitors.build_quality_monitor_job(warehouse, feed),
        "corrected-orders": lambda: monitors.build_corrected_orders_job(
            warehouse, feed, read_stream("order_corrections")
        ),
    }
    _run_stream(job_factories[args.stream](), args)


@register_command("statement", "--warehouse", "--output", "--rows")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the stored tables."""
    Warehouse(spark, args.warehouse).register_views()
    _output_result(spark.sql(args.statement), args)


@register_command("--warehouse")
def tables(spark: SparkSession, args: Namespace) -> None:
    """Print each stored table's folders, followed by any unused folders."""
    _print_unused_folders(Warehouse(spark, args.warehouse))


@register_command("table", "--warehouse")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's appended commits into a single folder."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction():
        warehouse.compact(args.table)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments, setting ``run`` to the selected subcommand's handler."""
    parser = ArgumentParser(prog="marginlens", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    parser.add_argument(
        "--home",
        help="the folder in which queries keep their stored tables between runs",
    )
    parser.add_argument(
        "--stored-orders",
        help="a rebuilt warehouse from whose clean orders the queries start",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in COMMANDS.items():
        help_text = inspect.getdoc(function)
        subcommand = subcommands.add_parser(
            function.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subcommand.set_defaults(run=function)
        for argument in arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marginlens").setLevel(logging.INFO)
    start_session = local_session if args.local else build_session
    settings = {
        HOME_CONFIG_KEY: args.home,
        order_queries.STORED_ORDERS_SETTING: args.stored_orders,
    }
    with start_session(
        settings={name: value for name, value in settings.items() if value}
    ) as spark:
        args.run(spark, args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_stream(job: StreamJob | JobChain, args: Namespace) -> None:
    if args.follow:
        job.follow(args.follow).awaitTermination()
    else:
        job.catch_up()


def _order_store(spark: SparkSession, args: Namespace) -> OrderStore:
    reports = [
        maintained.monthly_sales_trend,
        maintained.daily_sales,
        maintained.discount_levels,
        maintained.customer_features,
    ]
    return OrderStore(Warehouse(spark, args.warehouse), reports, MONTHLY_LAYOUT)


def _print_unused_folders(warehouse: Warehouse) -> None:
    for name in warehouse.names():
        for folder in warehouse.folders(name):
            print(f"{name}\t{folder}")
    for folder in warehouse.unused_folders():
        print(f"(unused)\t{folder}")
