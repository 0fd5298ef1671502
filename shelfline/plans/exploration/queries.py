"""Entry points for exploratory analysis of the raw catalogue and the sales extract, both before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import SALES_COLUMN
from shelfline.plans.exploration import breadth, chain, profile, sales
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue column's ordinal position, type category and non-missing count."""
    return profile.profile_columns(read_table(spark, data_dir, "raw_sales"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for catalogue columns with missing values."""
    return profile.null_profile(profile_columns(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each string column in the catalogue."""
    return profile.describe_text(read_table(spark, data_dir, "raw_sales"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the catalogue's numeric columns in one pass, with approximate quartiles and distinct counts."""
    return profile.approximate_profile(read_table(spark, data_dir, "raw_sales"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the catalogue."""
    return profile.duplicate_rows(read_table(spark, data_dir, "raw_sales"))


def visibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shelf visibility values that are zero, missing or outside [0, 1]."""
    return chain.visibility_audit(read_table(spark, data_dir, "raw_sales"))


def outlet_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of catalogue rows and the outlet count per outlet type and per city tier."""
    return chain.outlet_mix(read_table(spark, data_dir, "raw_sales"))


def skus_by_opening_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct SKUs by outlet opening year, and find each year's outlet with the most SKUs."""
    return chain.breadth_by_opening_year(read_table(spark, data_dir, "raw_sales"))


def price_quartile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and SKUs in each exact price quartile band."""
    return chain.price_quartile_bands(read_table(spark, data_dir, "raw_sales"))


def approx_catalog_breadth(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store per-outlet item sketches and estimate distinct items per outlet, outlet type and city tier, and overall."""
    store = open_store(spark, warehouse, "breadth")
    breadth.append_sketches(
        read_table(spark, data_dir, "raw_sales"), store, from_scratch=True
    )
    return breadth.estimate_breadth(store)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each numeric column in the sales extract."""
    return profile.describe_numeric(read_table(spark, data_dir, "sales_history"))


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of sales on linear and log scales."""
    return sales.sales_histograms(read_table(spark, data_dir, "sales_history"))


def sales_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median and skewness of sales."""
    return sales.sales_moments(read_table(spark, data_dir, "sales_history"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean and count of sales per category."""
    return sales.sales_by_category(read_table(spark, data_dir, "sales_history"))


def avg_sales_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per outlet type and per outlet size."""
    return sales.sales_by_outlet_attribute(read_table(spark, data_dir, "sales_history"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric columns in the sales extract."""
    return profile.correlation_matrix(read_table(spark, data_dir, "sales_history"))


def correlation_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with sales."""
    return profile.correlation_with(
        read_table(spark, data_dir, "sales_history"), SALES_COLUMN
    )


def eda_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the full EDA report for the sales extract and return its summary row."""
    return sales.publish_eda_report(
        read_table(spark, data_dir, "sales_history"),
        open_store(spark, warehouse, "study"),
    )
