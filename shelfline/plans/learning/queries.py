"""Entry points for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.learning import outlets, sales_factors, sales_model
from shelfline.plans.marts.star import read_star_schema
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on price and visibility, the two factors of revenue potential, for each outlet type."""
    return sales_factors.sales_regression(read_table(spark, data_dir, "sales_history"))


def item_outlet_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item and outlet effects on log sales, each controlling for the other."""
    return sales_factors.item_outlet_effects(
        read_table(spark, data_dir, "sales_history")
    )


def predict_listing_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train on the sales extract and predict sales for every listing in the catalogue."""
    return sales_model.train_and_score(
        read_table(spark, data_dir, "sales_history"),
        read_table(spark, data_dir, "raw_sales"),
        open_store(spark, warehouse, "sales_model"),
        open_store(spark, warehouse, "predictions"),
    )


def outlet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into four segments by their mix of Budget, Mid-Range and Premium listings."""
    return outlets.outlet_segments(read_star_schema(spark, data_dir))


def predict_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outlet size from outlet type, city tier and distinct item count, improving on mode imputation."""
    return outlets.predict_outlet_size(read_table(spark, data_dir, "raw_sales"))
