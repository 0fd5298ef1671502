"""Four types of declarative column check, and a runner that evaluates any number of them in one Spark job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from shelfline.functions.sql import (
    with_columns,
    key_hash,
    literal,
    literals,
    aliased_columns,
    stack_expr,
)
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.rows import union_all
from shelfline.sources.tables import create_small_df

CHECK_KEY = ("model", "column_name", "test_name")


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    @property
    def key(self) -> dict[str, str]:
        return dict(zip(CHECK_KEY, (self.model, self.column, self.name)))


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    name = "not_null"

    @property
    def is_violated(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in `values`. Nulls pass."""

    name = "accepted_values"
    values: tuple[str | int, ...]

    @property
    def is_violated(self) -> str:
        return f"{self.column} NOT IN ({literals(self.values)})"


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated value. Nulls pass."""

    name = "unique"


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose foreign key is missing from the same column of `parent`. Nulls pass."""

    name = "relationships"
    parent: str


# Checks that can be evaluated on each row independently.
RowCheck = NotNull | AcceptedValues


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count. A failing check does not stop the others."""
    is_counted_per_row = f"test_name IN ({literals([NotNull.name, Relationship.name])})"
    failures = find_failing_values(models, checks).select(
        *CHECK_KEY, *aliased_columns(failures=f"IF({is_counted_per_row}, row_count, 1)")
    )
    declared_checks = create_small_df(
        failures.sparkSession,
        (check.key for check in checks),
        ", ".join(f"{column} string" for column in CHECK_KEY),
    )
    totals = (
        union_all([failures, declared_checks])
        .groupBy(*CHECK_KEY)
        .agg(*aliased_columns(failures="coalesce(sum(failures), 0)"))
    )
    return with_columns(totals, passed="failures = 0")


def find_failing_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and failing value, with `failing_value` as a string and its `row_count`.

    Each model is scanned once for all its row checks and once for all its keys used in relationship checks. Keys with
    only a uniqueness check are read separately.
    """
    row_checks: dict[str, list[RowCheck]] = {}
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks.setdefault(check.model, []).append(check)
    row_failures = [
        _find_row_check_failures(models[model], model_checks)
        for model, model_checks in row_checks.items()
    ]
    key_checks = [check for check in checks if not isinstance(check, RowCheck)]
    return union_all(
        [*row_failures, _find_key_check_failures(models, key_checks)]
        if key_checks
        else row_failures
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of a column with its row_count."""
    return (
        rows.where(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*aliased_columns(row_count="count(*)"))
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null keys in `child` that are missing from `parent`, each with its row_count."""
    return value_counts(child, column).join(
        parent.select(column).distinct(), column, "left_anti"
    )


def any_check_fails_sql(checks: Sequence[RowCheck]) -> str:
    """Build a SQL predicate that is true when a row fails any of the checks. It never evaluates to null."""
    return f"coalesce({' OR '.join(check.is_violated for check in checks)}, false)"


def failed_check_labels_sql(checks: Sequence[RowCheck]) -> str:
    """Build a SQL expression for the sorted labels of the checks a row fails, such as 'not_null:item_mrp'."""
    labels = sorted(
        (f"{check.name}:{check.column}", check.is_violated) for check in checks
    )
    return f"array_compact(array({', '.join(f'IF({condition}, {literal(label)}, NULL)' for label, condition in labels)}))"


def _find_row_check_failures(rows: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count failures, grouping by invalid values first. Nearly all rows have none, leaving few groups to unpivot."""
    invalid_value_exprs = {}
    count_exprs = {}
    failure_entries = []
    for index, check in enumerate(checks):
        value = "NULL"
        if isinstance(check, AcceptedValues):
            value = f"value_{index}"
            invalid_value_exprs[value] = (
                f"IF({check.is_violated}, {check.column}, NULL)"
            )
        count_exprs[f"rows_{index}"] = f"count_if({check.is_violated})"
        failure_entries.append(
            {**_failure_exprs(check, value), "row_count": f"rows_{index}"}
        )
    unpivoted = (
        rows.groupBy(*aliased_columns(**invalid_value_exprs))
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(stack_expr(failure_entries))
    )
    return (
        unpivoted.where("row_count > 0")
        .groupBy(*CHECK_KEY, "failing_value")
        .agg(*aliased_columns(row_count="sum(row_count)"))
    )


def _find_key_check_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Find duplicate and orphan keys by counting rows per key and model in one aggregation, avoiding anti-joins."""
    key_columns: dict[str, set[str]] = {}
    relationship_columns: dict[str, set[str]] = {}
    failure_entries = []
    for check in checks:
        key_columns.setdefault(check.model, set()).add(check.column)
        failure_condition = f"in_{check.model} > 1"
        if isinstance(check, Relationship):
            key_columns.setdefault(check.parent, set()).add(check.column)
            for model in (check.model, check.parent):
                relationship_columns.setdefault(model, set()).add(check.column)
            failure_condition = f"in_{check.parent} = 0"
        row_count_expr = f"IF(key_column = {literal(check.column)} AND {failure_condition}, in_{check.model}, 0)"
        failure_entries.append(
            {**_failure_exprs(check, "key"), "row_count": row_count_expr}
        )
    keys = [
        _unpivot_keys(models, model, columns)
        for model, columns in relationship_columns.items()
    ]
    for model, columns in key_columns.items():
        if unique_only_columns := columns - relationship_columns.get(model, set()):
            keys.append(
                _find_duplicate_candidates(
                    _unpivot_keys(models, model, unique_only_columns)
                )
            )
    counts = (
        union_all(keys)
        .groupBy("key_column", "key")
        .agg(
            *aliased_columns(
                **{
                    f"in_{model}": f"count_if(holder = {literal(model)})"
                    for model in key_columns
                }
            )
        )
    )
    failing_keys = counts.where(
        " OR ".join(f"{entry['row_count']} > 0" for entry in failure_entries)
    )
    return failing_keys.selectExpr(stack_expr(failure_entries)).where("row_count > 0")


def _unpivot_keys(
    models: Mapping[str, DataFrame], model: str, columns: set[str]
) -> DataFrame:
    """Unpivot the given columns of a model into one row per non-null value."""
    entries = [
        {"key_column": literal(column), "key": f"string({column})"}
        for column in sorted(columns)
    ]
    return (
        models[model]
        .selectExpr(f"{literal(model)} AS holder", stack_expr(entries))
        .where("key IS NOT NULL")
    )


def _find_duplicate_candidates(keys: DataFrame) -> DataFrame:
    """Return the keys whose hash occurs more than once. The rest are unique, so only their hashes are shuffled."""
    hashed = with_columns(keys, key_hash=key_hash(["key_column", "key"]))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    return hashed.join(
        broadcast_if_small(duplicate_hashes), "key_hash", "left_semi"
    ).drop("key_hash")


def _failure_exprs(check: Check, value: str) -> dict[str, str]:
    key_literals = {column: literal(name) for column, name in check.key.items()}
    return {**key_literals, "failing_value": f"string({value})"}
