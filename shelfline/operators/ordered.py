"""Running totals, lag and lead over groups of any size.

A plain window sorts each group in a single task. Here a skewed group, one with more rows than the average
partition, is range-partitioned into slices. Each slice gets its own window, and a second window over one
summary row per slice propagates the result across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sql import with_columns, aliased_columns, partition_by
from shelfline.operators.joins import null_safe_join
from shelfline.session import get_shuffle_partitions
from shelfline.sources.scratch import materialize, materialize_and_measure

# Groups of up to this many rows are never worth splitting.
SMALL_GROUP_SETTING = "spark.shelfline.smallGroupRows"
SMALL_GROUP_ROWS = 200_000

_SLICE_COLUMN = "_slice"
_UNSPLIT_SLICE = 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `by` and sorted ascending by `order`, which must be unique within a group."""

    sliced_rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Materialise `df` and split any group that is too large for one task into slices."""
        spark = df.sparkSession
        group_by = tuple(group_by)
        order_by = tuple(order_by)
        materialized, metrics = materialize_and_measure(
            with_columns(df, **{_SLICE_COLUMN: str(_UNSPLIT_SLICE)}),
            row_count="count(*)",
        )
        num_partitions = get_shuffle_partitions(spark)
        small_group_rows = int(
            spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS))
        )
        skew_threshold = max(small_group_rows, metrics["row_count"] // num_partitions)
        if metrics["row_count"] <= skew_threshold:
            return cls(materialized, group_by, order_by, has_cuts=False)

        group_keys = [*group_by, _SLICE_COLUMN]
        oversized_groups = (
            materialized.groupBy(*group_keys)
            .count()
            .where(f"count > {skew_threshold}")
            .drop("count")
        )
        skewed_keys, skew_metrics = materialize_and_measure(
            oversized_groups, group_count="count(*)"
        )
        if not skew_metrics["group_count"]:
            return cls(materialized, group_by, order_by, has_cuts=False)

        # At most `num_partitions` groups can exceed the threshold, which bounds the size of this broadcast.
        skewed_keys = F.broadcast(skewed_keys)
        range_partitioned = null_safe_join(
            materialized, skewed_keys, group_keys, "left_semi"
        ).repartitionByRange(num_partitions, *group_by, *order_by)
        # Range boundaries are sampled and non-deterministic, so materialise the slices before using them.
        slices = materialize(
            with_columns(
                range_partitioned, **{_SLICE_COLUMN: "spark_partition_id() + 1"}
            )
        )
        return cls(
            null_safe_join(
                materialized, skewed_keys, group_keys, "left_anti"
            ).unionByName(slices),
            group_by,
            order_by,
            has_cuts=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(_SLICE_COLUMN)

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def with_totals(self, **measures: str) -> "OrderedGroups":
        """For each measure, add `running_<name>`, its cumulative sum including the current row, and
        `total_<name>`, its group total. Measures must be non-null."""
        running_frame = "ROWS UNBOUNDED PRECEDING"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        local, summary, carried, combined = {}, {}, {}, {}
        for name, expr in measures.items():
            running_col = f"running_{name}"
            total_col = f"total_{name}"
            subtotal_col = f"_part_{name}"
            local[running_col] = f"sum({expr}) {self._in_slice(running_frame)}"
            local[total_col] = f"sum({expr}) {self._in_slice(unbounded_frame)}"
            summary[subtotal_col] = f"sum({expr})"
            carried[f"_before_{name}"] = (
                f"sum({subtotal_col}) {self._over_slices(running_frame)} - {subtotal_col}"
            )
            carried[f"_overall_{name}"] = (
                f"sum({subtotal_col}) {self._over_slices(unbounded_frame)}"
            )
            combined[running_col] = f"{running_col} + coalesce(_before_{name}, 0)"
            combined[total_col] = f"coalesce(_overall_{name}, {total_col})"
        return self._scan(local, summary, carried, combined)

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of `columns` from the previous row in the group, or null for the first row."""
        return self._with_neighbour(name, columns, shift="lag", edge="max_by")

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of `columns` from the next row in the group, or null for the last row."""
        return self._with_neighbour(name, columns, shift="lead", edge="min_by")

    def _with_neighbour(
        self, name: str, columns: Sequence[str], shift: str, edge: str
    ) -> "OrderedGroups":
        struct_expr = f"struct({', '.join(columns)})"
        return self._scan(
            local={name: f"{shift}({struct_expr}) {self._in_slice()}"},
            summary={
                "_edge": f"{edge}({struct_expr}, struct({', '.join(self.order)}))"
            },
            carried={"_across": f"{shift}(_edge) {self._over_slices()}"},
            combined={name: f"coalesce({name}, _across)"},
        )

    def _scan(
        self,
        local: Mapping[str, str],
        summary: Mapping[str, str],
        carried: Mapping[str, str],
        combined: Mapping[str, str],
    ) -> "OrderedGroups":
        """Evaluate `local` within each slice. For split groups, aggregate each slice with `summary`,
        evaluate `carried` over those summaries, and merge both results with `combined`.
        """
        windowed = with_columns(self.sliced_rows, **local)
        if not self.has_cuts:
            return replace(self, sliced_rows=windowed)
        slice_keys = [*self.by, _SLICE_COLUMN]
        summaries = (
            self.sliced_rows.where(f"{_SLICE_COLUMN} <> {_UNSPLIT_SLICE}")
            .groupBy(*slice_keys)
            .agg(*aliased_columns(**summary))
        )
        # There is one summary per skewed group and range partition, so at most twice the partition count in total.
        carried_values = F.broadcast(
            summaries.select(*slice_keys, *aliased_columns(**carried))
        )
        joined = null_safe_join(windowed, carried_values, slice_keys, "left")
        return replace(
            self, sliced_rows=with_columns(joined, **combined).drop(*carried)
        )

    def _in_slice(self, frame: str = "") -> str:
        return f"OVER ({partition_by([*self.by, _SLICE_COLUMN])} ORDER BY {', '.join(self.order)} {frame})"

    def _over_slices(self, frame: str = "") -> str:
        return f"OVER ({partition_by(self.by)} ORDER BY {_SLICE_COLUMN} {frame})"
