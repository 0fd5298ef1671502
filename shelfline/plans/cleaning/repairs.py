"""Imputation and normalisation rules for cleaning raw listings. No rows are added or dropped."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfline.catalogue import UNKNOWN_SIZE
from shelfline.functions.missing import (
    non_blank_or_null,
    finite_or_null,
    positive_or_null,
)
from shelfline.functions.numbers import exact_mean, exact_sums
from shelfline.functions.retail import normalise_fat_label
from shelfline.functions.sql import with_columns, literal, aliased_columns, stack_expr
from shelfline.functions.statistics import approximate_quantiles, mode_from_counts
from shelfline.operators.joins import Lookup, broadcast_materialised_if_small
from shelfline.operators.ranks import quantiles_from_ranks, value_ranks
from shelfline.session import run_parallel_or_raise
from shelfline.sources.scratch import materialize
from shelfline.sources.store import Snapshot


def median_weights(raw: DataFrame, tallied: bool = False) -> DataFrame:
    """Compute each category's median weight, which is robust to a few outliers entered in grams.

    Pack weights have low cardinality, so one pass reduces the catalogue to a small table of counts.
    """
    ranks = value_ranks(
        with_columns(raw, weight=finite_or_null("item_weight")),
        ["item_type"],
        "weight",
        _row_count(tallied),
    )
    return quantiles_from_ranks(ranks, ["item_type"], "weight", {"median_weight": 0.5})


def approximate_median_weights(raw: DataFrame) -> DataFrame:
    """Estimate each category's median as an observed weight with a rank error of at most 0.05 percent."""
    median = approximate_quantiles(finite_or_null("item_weight"), "0.5D")
    return raw.groupBy("item_type").agg(*aliased_columns(median_weight=median))


def mean_visibilities(raw: DataFrame, tallied: bool = False) -> DataFrame:
    """Compute each category's mean positive visibility.

    The sum is exact, so row order cannot affect how a halfway value, such as 0.00185, is later rounded.
    """
    return raw.groupBy("item_type").agg(
        *aliased_columns(
            mean_visibility=exact_mean(positive_or_null("item_visibility"), tallied)
        )
    )


def commonest_sizes(raw: DataFrame, tallied: bool = False) -> DataFrame:
    """Compute the most frequent size among each outlet type's rows, breaking ties by ascending code point order."""
    counts = raw.groupBy("outlet_type", "outlet_size").agg(
        *aliased_columns(count=_row_count(tallied))
    )
    return counts.groupBy("outlet_type").agg(
        *aliased_columns(
            commonest_size=mode_from_counts(non_blank_or_null("outlet_size"), "count")
        )
    )


@dataclass(frozen=True)
class Repair:
    """Replaces `column` with the SQL expression `rule`, which may reference `fill`, a statistic computed per `key`."""

    column: str
    key: str
    fill: str
    statistic: Callable[..., DataFrame]
    rule: str

    def learn(self, raw: DataFrame, repair_stats: DataFrame | None = None) -> Lookup:
        """Compute a catalogue's fill values. Pass the result of `aggregate_repair_stats` to avoid another scan."""
        fill_values = (
            self.statistic(raw)
            if repair_stats is None
            else self.statistic(repair_stats, tallied=True)
        )
        return Lookup.of(fill_values, self.key, self.fill)

    def apply(self, df: DataFrame, fill_values: Lookup) -> DataFrame:
        """Return `df` with this repair applied to its column."""
        return with_columns(fill_values.add_to(df), **{self.column: self.rule}).drop(
            self.fill
        )


WEIGHT_REPAIR = Repair(
    column="item_weight",
    key="item_type",
    fill="median_weight",
    statistic=median_weights,
    rule=f"coalesce({finite_or_null('item_weight')}, median_weight)",
)
# A listed item always takes some shelf space, so a visibility of exactly zero is a data entry error.
VISIBILITY_REPAIR = Repair(
    column="item_visibility",
    key="item_type",
    fill="mean_visibility",
    statistic=mean_visibilities,
    rule=f"IF(item_visibility = 0, mean_visibility, {finite_or_null('item_visibility')})",
)
SIZE_REPAIR = Repair(
    column="outlet_size",
    key="outlet_type",
    fill="commonest_size",
    statistic=commonest_sizes,
    rule=f"coalesce({non_blank_or_null('outlet_size')}, commonest_size, {literal(UNKNOWN_SIZE)})",
)
ALL_REPAIRS = (WEIGHT_REPAIR, VISIBILITY_REPAIR, SIZE_REPAIR)


def aggregate_repair_stats(raw: DataFrame) -> DataFrame:
    """Pre-aggregate the counts and sums needed by every repair's statistic in one pass over the catalogue.

    Each row is counted once per repair, with all but that repair's key and column set to null, so the number of groups
    is a sum rather than a product. Fill values ignore null keys and values, and therefore other repairs' groups too.
    """
    group_cols = ("item_type", "item_weight", "outlet_type", "outlet_size")
    per_repair = raw.selectExpr(
        stack_expr(
            [
                {
                    column: column if column in (repair.key, repair.column) else "NULL"
                    for column in (*group_cols, "item_visibility")
                }
                for repair in ALL_REPAIRS
            ]
        )
    )
    return per_repair.groupBy(*group_cols).agg(
        *aliased_columns(
            copies="count(*)", **exact_sums(positive_or_null("item_visibility"))
        )
    )


@dataclass(frozen=True)
class Cleaner:
    """Holds fill values computed from one catalogue and applies them to that catalogue or to later batches."""

    fills: Mapping[Repair, Lookup]

    @classmethod
    def learn(
        cls, raw: DataFrame, repairs: Sequence[Repair] = ALL_REPAIRS
    ) -> "Cleaner":
        """Compute the fill values for the given repairs in parallel. The full set of repairs shares a single scan."""
        repair_stats = (
            materialize(aggregate_repair_stats(raw))
            if set(repairs) == set(ALL_REPAIRS)
            else None
        )
        lookups = run_parallel_or_raise(
            raw.sparkSession,
            {
                repair.fill: partial(repair.learn, raw, repair_stats)
                for repair in repairs
            },
        )
        return cls({repair: lookups[repair.fill] for repair in repairs})

    @classmethod
    def read(cls, snapshot: Snapshot) -> "Cleaner":
        """Load a cleaner from a snapshot that contains its `tables`."""
        return cls(
            {
                repair: Lookup(
                    repair.key,
                    broadcast_materialised_if_small(snapshot.read(repair.fill)),
                )
                for repair in ALL_REPAIRS
            }
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The fill value tables, to be stored alongside the tables built with them."""
        return {repair.fill: lookup.entries for repair, lookup in self.fills.items()}

    def with_fills(self, df: DataFrame) -> DataFrame:
        """Add the fill values for each row's category and outlet type, leaving existing columns unchanged."""
        for lookup in self.fills.values():
            df = lookup.add_to(df)
        return df

    def clean(self, df: DataFrame) -> DataFrame:
        """Normalise fat labels, set non-finite prices to null and apply the repairs. Other columns pass through."""
        rules = {
            "item_fat_content": normalise_fat_label("item_fat_content"),
            "item_mrp": finite_or_null("item_mrp"),
            **{repair.column: repair.rule for repair in self.fills},
        }
        return self.with_fills(df).selectExpr(
            *(
                f"{rules[column]} AS {column}" if column in rules else column
                for column in df.columns
            )
        )


def clean(raw: DataFrame, repairs: Sequence[Repair] = ALL_REPAIRS) -> DataFrame:
    """Clean a catalogue using its own statistics. Jobs can omit repairs for columns they do not use."""
    return Cleaner.learn(raw, repairs).clean(raw)


def _row_count(tallied: bool) -> str:
    """Build a SQL aggregate that counts catalogue rows. Set `tallied` if the input is pre-aggregated."""
    return "sum(copies)" if tallied else "count(*)"
