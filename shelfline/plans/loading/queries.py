"""Entry points for a delivery stored as a table of numbered lines.

For a folder of CSV files, pass `read_delivery(spark, folder)` to the underlying functions, or use `full_refresh`.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import HAS_IDENTIFIERS
from shelfline.functions.sql import literal
from shelfline.operators.rows import union_all
from shelfline.plans.loading import chunks, headers, ingest, partial, study
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def ingest_chunked_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load each file up to its first invalid chunk and report the load progress per file."""
    return chunks.load_in_chunks(
        read_table(spark, data_dir, "catalog_lines"),
        open_store(spark, warehouse, "raw"),
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected columns."""
    return headers.check_headers(read_table(spark, data_dir, "catalog_lines"))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each file's lines would be rejected, so the sender knows what to fix."""
    return ingest.reject_reasons(read_table(spark, data_dir, "catalog_lines"))


def csv_preload_study(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store a profile of the delivered files without loading them. Return each column's type, null count and range."""
    return study.profile_lines(
        read_table(spark, data_dir, "catalog_lines"),
        open_store(spark, warehouse, "preload"),
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that the delivery would add, remove or change in the outlets it covers."""
    return partial.diff_delivery(
        read_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "catalog_lines"),
    )


def replace_delivered_outlets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the delivered outlets in the raw table (seeded from the catalogue) and report on all outlets."""
    lines = read_table(spark, data_dir, "catalog_lines")
    raw_df = read_table(spark, data_dir, "raw_sales")
    return partial.replace_outlets(
        lines, open_store(spark, warehouse, "raw"), initial=raw_df
    )


def union_listing_sources(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the union of the catalogue and sales extract rows that have identifiers, with values unchanged."""
    sources = [
        read_table(spark, data_dir, name)
        .where(HAS_IDENTIFIERS)
        .selectExpr(f"{literal(name)} AS source_table", "*")
        for name in ("raw_sales", "sales_history")
    ]
    return open_store(spark, warehouse, "combined").publish(
        "all_listings", union_all(sources)
    )
