"""Helpers for converting between Python values, SQL expressions and columns."""

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for an IN list or an array."""
    return ", ".join(literal(value) for value in values)


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `select` or `agg`, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def stack_expr(entries: Sequence[Mapping[str, str]]) -> str:
    """Build a `stack` expression that unpivots each row into one row per entry. Entries must have the same columns."""
    values = ", ".join(sql for entry in entries for sql in entry.values())
    return f"stack({len(entries)}, {values}) AS ({', '.join(entries[0])})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def partition_by(columns: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def key_hash(columns: Sequence[str]) -> str:
    """Hash the key columns, for use as the leading sort key wherever Spark sorts by them.

    Spark's sort is fast only when the eight-byte sort prefixes differ, and identifiers often share a prefix.
    """
    return f"xxhash64({', '.join(columns)})"
