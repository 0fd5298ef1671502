"""Load, clean, model, test and analyse a retail catalogue.

A command ends with status 1 if the data was refused or failed its tests, so that a scheduler can hold back
the steps that follow.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import AS_OF_YEAR, LISTING_CHANGES_SCHEMA
from shelfline.plans.changes import upkeep
from shelfline.plans.cleaning.gate import clean_and_publish, gate_report
from shelfline.plans.dashboard import serving
from shelfline.plans.loading import chunks, ingest, partial
from shelfline.plans.loading.refresh import full_refresh
from shelfline.plans.loading.study import PROFILE_TABLE, profile_folder
from shelfline.plans.marts.build import (
    build_from_clean_table,
    build_report,
    get_marts_snapshot,
    read_stored_models,
)
from shelfline.plans.marts.names import DEFAULT_PREFIX, data_dictionary, publish_views
from shelfline.plans.quality.model_tests import run_model_tests
from shelfline.registry import QUERIES
from shelfline.session import start_session
from shelfline.sources.compaction import compact_tables
from shelfline.sources.delivery import read_delivery, scan_delivery
from shelfline.sources.store import Store, open_store
from shelfline.sources.tables import conform_to_schema, create_small_df
from shelfline.streaming.deliveries import start_file_ingest
from shelfline.streaming.runner import Pace

# What a command has to show, and whether it found the data in order.
CommandResult = tuple[DataFrame, bool]


def refresh(spark: SparkSession, given: Namespace) -> CommandResult:
    """Load, clean, build and test in one run, and show the headline figures."""
    summary = full_refresh(spark, given.input, given.warehouse, given.as_of_year)
    return summary, summary.first().gate_passed


def study(spark: SparkSession, given: Namespace) -> CommandResult:
    """Profile a folder of CSV files and check it against the load, without loading it. Shows one of the tables."""
    profile_folder(spark, given.input, given.report)
    return Store(spark, given.report).read(given.table), True


def diff(spark: SparkSession, given: Namespace) -> CommandResult:
    """Show the listings that a folder of CSV files would add, remove or change in the raw table."""
    raw = ingest.read_stored_catalogue(open_store(spark, given.warehouse, "raw"))
    return partial.diff_delivery(raw, read_delivery(spark, given.input)), True


def load(spark: SparkSession, given: Namespace) -> CommandResult:
    """Load a folder of CSV files into the raw table."""
    store = open_store(spark, given.warehouse, "raw")
    if given.mode == "chunked":
        report = chunks.load_in_chunks(read_delivery(spark, given.input), store)
        return report, report.where("status <> 'complete'").isEmpty()
    if given.mode == "outlets":
        return partial.replace_outlets(read_delivery(spark, given.input), store), True
    ingest.load_delivery(scan_delivery(spark, given.input), store)
    return ingest.load_log(store), True


def watch(spark: SparkSession, given: Namespace) -> CommandResult:
    """Append the CSV files that are new in a folder to the raw table, each exactly once."""
    store = open_store(spark, given.warehouse, "raw")
    start_file_ingest(given.input, store, Pace(interval=given.every)).awaitTermination()
    return ingest.load_log(store), True


def clean(spark: SparkSession, given: Namespace) -> CommandResult:
    """Repair the raw table, and publish the clean table if it passes the quality gate."""
    raw = ingest.read_stored_catalogue(open_store(spark, given.warehouse, "raw"))
    outcome = clean_and_publish(raw, open_store(spark, given.warehouse, "clean"))
    return gate_report(spark, {ingest.RAW_TABLE: outcome}), outcome.passed


def build(spark: SparkSession, given: Namespace) -> CommandResult:
    """Build the dimensions and the fact table from the clean table."""
    return (
        build_report(
            build_from_clean_table(
                open_store(spark, given.warehouse, "marts"), given.as_of_year
            )
        ),
        True,
    )


def update(spark: SparkSession, given: Namespace) -> CommandResult:
    """Merge a batch of changes into the facts, refresh the dashboard and test the models."""
    changes = conform_to_schema(
        spark.read.parquet(given.changes), LISTING_CHANGES_SCHEMA, given.changes
    )
    tests = upkeep.update_warehouse(changes, given.warehouse)
    return upkeep.served_tiers(spark, given.warehouse), tests.passed


def publish(spark: SparkSession, given: Namespace) -> CommandResult:
    """Give the staging view and the marts stable names in Spark's catalog, and show their data dictionary."""
    publish_views(open_store(spark, given.warehouse, "marts"), given.prefix)
    return data_dictionary(spark, given.prefix), True


def check(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run the declared tests on the staging view and the marts."""
    run = run_model_tests(read_stored_models(spark, given.warehouse))
    return (
        run.results.orderBy("passed", "model", "column_name", "test_name"),
        run.passed,
    )


def dashboard(spark: SparkSession, given: Namespace) -> CommandResult:
    """Recompute the dashboard's tables from the marts, and show its findings."""
    store = open_store(spark, given.warehouse, "dashboard")
    serving.refresh_dashboard(
        open_store(spark, given.warehouse, "marts").snapshot(), store
    )
    return serving.build_chart_tables(store.snapshot())["insight_sentences"], True


def sql(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run a Spark SQL statement over the raw, clean, mart, report and dashboard tables."""
    stores = {
        name: open_store(spark, given.warehouse, name).snapshot()
        for name in ("raw", "clean", "marts", "reports", "dashboard")
    }
    for snapshot in stores.values():
        snapshot.create_views()
    if get_marts_snapshot(spark, given.warehouse):
        read_stored_models(spark, given.warehouse)
    if stores["dashboard"].tables:
        for name, rows in serving.build_chart_tables(stores["dashboard"]).items():
            rows.createOrReplaceTempView(name)
    return spark.sql(given.statement), True


def compact(spark: SparkSession, given: Namespace) -> CommandResult:
    """Rewrite the tables of a store into few files, and list the folders that now hold them."""
    store = open_store(spark, given.warehouse, given.store)
    if tables := list(store.snapshot().tables):
        with store.update() as draft:
            compact_tables(draft, tables)
    current = store.snapshot()
    folders = [
        f"{store.path}/{folder}"
        for table in tables
        for folder in current.folders(table)
    ]
    return (
        create_small_df(
            spark, ({"folder": folder} for folder in folders), "folder string"
        ),
        True,
    )


def query(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run a named query over the Parquet tables in a data folder, or over a warehouse."""
    options = {
        name: value
        for name, value in vars(given).items()
        if name in ("warehouse", "as_of_year")
    }
    rows = QUERIES[given.name](spark, given.data, **options)
    return rows, "passed" not in rows.columns or rows.where("NOT passed").isEmpty()


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    rows, in_order = given.command(start_session(given.master), given)
    if given.output:
        rows.write.save(given.output, format=given.format, header=True)
    else:
        rows.show(given.show, truncate=False)
    return 0 if in_order else 1


def _build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="such as local[8]; by default spark-submit chooses"
    )
    shared.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    shared.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "csv", "json"),
        help="of --output",
    )
    shared.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="how many rows to show"
    )
    parser = ArgumentParser(prog="shelfline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], CommandResult],
        reads_files: bool = False,
    ) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, parents=[shared]
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        if reads_files:
            options.add_argument(
                "--input", required=True, help="the folder of CSV files"
            )
        return options

    _add_year_argument(add(refresh, reads_files=True))
    preload = commands.add_parser("study", help=study.__doc__, parents=[shared])
    preload.set_defaults(command=study)
    preload.add_argument("--input", required=True, help="the folder of CSV files")
    preload.add_argument(
        "--report", required=True, help="the folder that holds the report's tables"
    )
    preload.add_argument(
        "--table",
        default=PROFILE_TABLE,
        help="such as header_check, reject_reasons or headline",
    )
    add(diff, reads_files=True)
    add(load, reads_files=True).add_argument(
        "--mode",
        default="full",
        choices=("full", "chunked", "outlets"),
        help="replace all rows, add each file up to its first bad chunk, or replace only the delivered outlets",
    )
    add(watch, reads_files=True).add_argument(
        "--every", help="keep looking at this interval, such as '1 minute'"
    )
    add(clean)
    _add_year_argument(add(build))
    add(update).add_argument(
        "--changes", required=True, help="a Parquet file or folder of change messages"
    )
    add(publish).add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="the names are <prefix>_marts.fact_sales and so on",
    )
    add(check)
    add(dashboard)
    add(sql).add_argument("statement")
    add(compact).add_argument("store", help="such as raw, clean or marts")

    names = commands.add_parser("query", help=query.__doc__).add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, function in QUERIES.items():
        options = names.add_parser(
            name, help=function.__doc__, description=function.__doc__, parents=[shared]
        )
        options.set_defaults(command=query)
        options.add_argument(
            "--data",
            default=".",
            help="the folder of Parquet input tables; by default this one",
        )
        parameters = inspect.signature(function).parameters
        if "warehouse" in parameters:
            options.add_argument(
                "--warehouse",
                help="read the marts from this folder, and keep there what is stored",
            )
        if "as_of_year" in parameters:
            _add_year_argument(options)
    return parser


def _add_year_argument(options: ArgumentParser) -> None:
    options.add_argument(
        "--as-of-year",
        type=int,
        default=AS_OF_YEAR,
        help="the year in which outlet ages are counted",
    )
