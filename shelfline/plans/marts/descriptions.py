"""The data dictionary. Descriptions are stored as column comments, which DESCRIBE shows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from shelfline.catalogue import MID_RANGE_MIN_PRICE, PREMIUM_MIN_PRICE

COLUMN_DESCRIPTIONS = {
    "fact_key": "MD5 of item_id and outlet_id, joined by a vertical bar",
    "product_key": "MD5 of item_id; the key of dim_product",
    "outlet_key": "MD5 of outlet_id; the key of dim_outlet",
    "item_id": "The item's code in the source",
    "outlet_id": "The outlet's code in the source",
    "item_category": "Product category",
    "fat_content": "Fat label, with known misspellings fixed",
    "item_weight_kg": "Weight in kilograms; the category's median where the source had none",
    "item_shelf_fraction": "Share of shelf space; the category's mean where the source had zero",
    "item_mrp": "List price; in dim_product the item's lowest",
    "price_tier": f"By the item's lowest price: Mid-Range from {MID_RANGE_MIN_PRICE}, Premium from {PREMIUM_MIN_PRICE}",
    "outlet_type": "Store format",
    "outlet_size": "Store size; the format's commonest where the source had none",
    "outlet_tier": "Tier of the outlet's city",
    "outlet_year_opened": "Year in which the outlet opened",
    "outlet_age_years": "Years between the opening and the as-of year of the build",
    "outlet_type_rank": "Formats numbered from the smallest (1) to the largest (4); 0 if unknown",
    "weighted_revenue_potential": "Price times shelf fraction: a proxy for revenue, not recorded sales",
    "change_id": "The change that last set the row; null if it comes from the full build",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description to the schema as a column comment."""
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"comment": COLUMN_DESCRIPTIONS[field.name]},
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))
