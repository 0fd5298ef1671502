"""Hash bucketing for listing tables, so that updating a subset of listings touches few partitions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import isqrt

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.sql import with_columns

BUCKET_COLUMN = "bucket"
# Number of buckets for a new table. Defaults to one per cluster core, clamped to these bounds.
BUCKETS_SETTING = "spark.shelfline.buckets"
MIN_BUCKETS = 16
MAX_BUCKETS = 4096
BUCKET_PART_COLUMN = "bucket_part"
# Target number of rows per task, and therefore per file, within a bucket.
ROWS_PER_PART = 250_000


@dataclass(frozen=True)
class Buckets:
    """Bucketing scheme in which the outlet hash selects a short bucket range and the item hash a bucket within it.

    A listing maps to one bucket and an outlet to a few, so even the largest outlet does not skew a single bucket.
    Ranges start at multiples of `stride`.
    """

    item: str
    outlet: str
    count: int
    stride: int = 1

    @classmethod
    def by(cls, spark: SparkSession, key_columns: Sequence[str]) -> "Buckets":
        """Create a bucketing scheme on the given item and outlet columns, using the session's bucket count."""
        default_count = min(
            max(spark.sparkContext.defaultParallelism, MIN_BUCKETS), MAX_BUCKETS
        )
        return cls(
            *key_columns, int(spark.conf.get(BUCKETS_SETTING, str(default_count)))
        )

    def as_grid(self) -> "Buckets":
        """Return a copy with adjacent rather than overlapping ranges, so an item also maps to only a few buckets."""
        return replace(self, stride=isqrt(self.count))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket column. If the item column is absent, explode each row over all of its outlet's buckets."""
        range_size = isqrt(self.count)
        offset_expr = (
            f"pmod(hash({self.item}), {range_size})"
            if self.item in df.columns
            else f"explode(sequence(0, {range_size - 1}))"
        )
        offset_df = with_columns(df, **{BUCKET_COLUMN: offset_expr})
        start_expr = f"int(pmod(hash({self.outlet}), {self.count}) div {self.stride} * {self.stride})"
        return with_columns(
            offset_df,
            **{BUCKET_COLUMN: f"({start_expr} + {BUCKET_COLUMN}) % {self.count}"},
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket, so that each bucket spans as few partitions as its size allows."""
        return self.assign(df).hint("rebalance", BUCKET_COLUMN).drop(BUCKET_COLUMN)

    def deal(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition about `row_count` rows by `BUCKET_PART_COLUMN`, which subdivides each bucket by item hash.

        Grouping by keys that include this column needs no further shuffle, and neither does writing the result.
        """
        parts_per_bucket = row_count // (self.count * ROWS_PER_PART) + 1
        part_expr = f"int({BUCKET_COLUMN} * {parts_per_bucket} + pmod(xxhash64({self.item}), {parts_per_bucket}))"
        return (
            with_columns(self.assign(df), **{BUCKET_PART_COLUMN: part_expr})
            .drop(BUCKET_COLUMN)
            .repartitionById(self.count * parts_per_bucket, BUCKET_PART_COLUMN)
        )

    def holding(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the given listing or outlet keys map to."""
        return set(
            self.assign(keys_df).selectExpr(f"collect_set({BUCKET_COLUMN})").first()[0]
        )


def parse_folder_bucket(folder: str) -> int | None:
    """Parse the bucket ID from a folder path. Return None for an unbucketed folder, which may contain any rows."""
    _, separator, bucket_id = folder.rpartition(f"/{BUCKET_COLUMN}=")
    return int(bucket_id) if separator else None
