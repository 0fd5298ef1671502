"""Entry points for the mart models. Those that write take a warehouse directory, or create a new one.

The stored fact table is always consistent with the stored dimensions: if a warehouse has facts, all three tables are
rebuilt together.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import AS_OF_YEAR, CATALOGUE_COLUMNS
from shelfline.operators.rows import union_all
from shelfline.plans.cleaning.repairs import SIZE_REPAIR, WEIGHT_REPAIR, clean
from shelfline.plans.marts import build, models, names
from shelfline.plans.marts.descriptions import with_column_comments
from shelfline.sources.delivery import IS_ACCEPTED, parse_lines
from shelfline.sources.scratch import materialize
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def stg_sales(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return the cleaned catalogue with business names and decimal measures, registered as the view `stg_sales`."""
    return build.register_staging_view(
        clean(read_table(spark, data_dir, "raw_sales")), as_of_year
    )


def dim_product(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and store the product dimension: one row per item, with its price tier."""
    if build.get_marts_snapshot(spark, warehouse):
        return _rebuild_models(spark, data_dir, warehouse)["dim_product"]
    staged = models.stg_sales(
        clean(read_table(spark, data_dir, "raw_sales"), (WEIGHT_REPAIR,))
    )
    return open_store(spark, warehouse, "marts").publish(
        "dim_product", with_column_comments(models.dim_product(staged))
    )


def dim_outlet(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Build and store the outlet dimension: one row per outlet, with its age and format rank."""
    if build.get_marts_snapshot(spark, warehouse):
        return _rebuild_models(spark, data_dir, warehouse, as_of_year)["dim_outlet"]
    staged = models.stg_sales(
        clean(read_table(spark, data_dir, "raw_sales"), (SIZE_REPAIR,)), as_of_year
    )
    return open_store(spark, warehouse, "marts").publish(
        "dim_outlet", with_column_comments(models.dim_outlet(staged))
    )


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and store the fact table (one row per listing, with keys and revenue potential) and its dimensions."""
    return _rebuild_models(spark, data_dir, warehouse)["fact_sales"]


def build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Build all four models from the cleaned catalogue and return a summary of each."""
    return build.build_report(_rebuild_models(spark, data_dir, warehouse, as_of_year))


def publish_sql_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    prefix: str = names.DEFAULT_PREFIX,
) -> DataFrame:
    """Build from the catalogue, then the delivery, and return the published views' data dictionary for each build."""
    store = open_store(spark, warehouse, "marts")
    parsed_lines = parse_lines(read_table(spark, data_dir, "catalog_lines"))
    build.build_from_raw(read_table(spark, data_dir, "raw_sales"), store)
    names.publish_views(store, prefix)
    first_dictionary = names.data_dictionary(spark, prefix)
    build.build_from_raw(
        materialize(parsed_lines.where(IS_ACCEPTED).select(*CATALOGUE_COLUMNS)), store
    )
    builds = enumerate(
        [first_dictionary, names.data_dictionary(spark, prefix)], start=1
    )
    return union_all(
        [
            dictionary.selectExpr(f"{build_no} AS build_no", "*")
            for build_no, dictionary in builds
        ]
    )


def _rebuild_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    as_of_year: int | None = None,
) -> dict[str, DataFrame]:
    """Build all models, defaulting to the stored as-of year. With a warehouse, also store incremental update state."""
    raw = read_table(spark, data_dir, "raw_sales")
    store = open_store(spark, warehouse, "marts")
    year = (
        store.snapshot().notes.get("as_of_year", AS_OF_YEAR)
        if as_of_year is None
        else as_of_year
    )
    return (
        build.build_from_raw(raw, store, year)
        if warehouse
        else build.build_marts(clean(raw), store, year)
    )
