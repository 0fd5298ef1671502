"""Input table schemas and business constants shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per listing. Field order matches the delivery files.
CATALOGUE_SCHEMA = StructType(
    [
        StructField("item_identifier", StringType()),
        StructField("item_weight", DoubleType()),
        StructField("item_fat_content", StringType()),
        StructField("item_visibility", DoubleType()),
        StructField("item_type", StringType()),
        StructField("item_mrp", DoubleType()),
        StructField("outlet_identifier", StringType()),
        StructField("outlet_establishment_year", IntegerType()),
        StructField("outlet_size", StringType()),
        StructField("outlet_location_type", StringType()),
        StructField("outlet_type", StringType()),
    ]
)
CATALOGUE_COLUMNS = tuple(CATALOGUE_SCHEMA.fieldNames())
LISTING_KEY = ("item_identifier", "outlet_identifier")
HAS_IDENTIFIERS = "item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL"

SALES_COLUMN = "item_outlet_sales"
SALES_HISTORY_SCHEMA = StructType(
    [*CATALOGUE_SCHEMA, StructField(SALES_COLUMN, DoubleType())]
)

DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

LISTING_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("sent_at", TimestampType()),
        StructField("change_type", StringType()),
        *CATALOGUE_SCHEMA,
    ]
)
IS_DELETE = "change_type = 'delete'"

# Accepted values for categorical columns. Outlet types are ordered from smallest to largest.
FAT_LABELS = ("Low Fat", "Regular")
OUTLET_TYPES = (
    "Grocery Store",
    "Supermarket Type1",
    "Supermarket Type2",
    "Supermarket Type3",
)
OUTLET_SIZES = ("Small", "Medium", "High")
CITY_TIERS = ("Tier 1", "Tier 2", "Tier 3")
PRICE_TIERS = ("Budget", "Mid-Range", "Premium")

# Corrections for known fat label misspellings, and the default outlet size when none can be inferred.
FAT_LABEL_FIXES = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
UNKNOWN_SIZE = "N/A"

# Inclusive lower bounds of the Mid-Range and Premium price tiers.
MID_RANGE_MIN_PRICE = 70
PREMIUM_MIN_PRICE = 140

# Default reference year for calculating outlet age.
AS_OF_YEAR = 2024
