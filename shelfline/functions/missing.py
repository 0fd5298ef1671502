"""SQL expressions that normalise missing values to null."""

from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from shelfline.functions.sql import quoted


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"


def positive_or_null(number: str) -> str:
    """Return the number if it is finite and positive, otherwise null."""
    return f"CASE WHEN {number} > 0 AND {number} < double('Infinity') THEN {number} END"


def non_blank_or_null(text: str) -> str:
    """Replace empty strings, space-only strings and the 'NaN' placeholder used in exports with null."""
    return f"CASE WHEN trim({text}) <> '' AND {text} <> 'NaN' THEN {text} END"


def normalise_missing(field: StructField) -> str:
    """Normalise a column's missing values to null according to its data type."""
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return finite_or_null(column)
    if isinstance(field.dataType, StringType):
        return non_blank_or_null(column)
    return column
