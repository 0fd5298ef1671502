"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sql import with_columns, key_hash, aliased_columns
from shelfline.session import get_shuffle_partitions
from shelfline.sources.scratch import materialize, materialize_and_measure

# Tables up to this size are worth broadcasting to avoid shuffling a much larger one.
BROADCAST_BYTES = 64 * 2**20
# A Bloom filter is stored as a table of indexed 64-bit words, capped so that it can always be broadcast.
_BLOOM_KEYS_PER_WORD = 8
_BLOOM_MAX_WORDS = BROADCAST_BYTES // 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `right` to `left` on `keys`, treating null keys as equal.

    No broadcast is forced: Spark broadcasts `right` if its measured size allows. Otherwise the
    null-safe comparison gives each side its own shuffle, even if it was just grouped by the same
    keys. Adaptive query execution (AQE) needs that plan shape to split a skewed key across tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str, blocks: str
) -> DataFrame:
    """Inner join with salting, for skew in the join's output rather than its input, which AQE cannot detect.

    Left rows are salted with a hash of `spread_by`, and right rows are replicated for every salt value.
    `blocks` is a SQL expression for a key's number of salts and must give the same result on both sides.
    It is capped at the number of shuffle partitions, as more salts would add no parallelism.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, "_block"]
    num_salts = f"int(least(ceil({blocks}), {num_partitions}))"
    # An explicit partition count stops Spark from coalescing the salted partitions because their input is small.
    salted_left = with_columns(
        left, _block=f"int(pmod(xxhash64({spread_by}), {num_salts}))"
    ).repartition(num_partitions, *salted_keys)
    replicated_right = with_columns(
        right, _block=f"explode(sequence(0, {num_salts} - 1))"
    )
    return salted_left.join(replicated_right, salted_keys).drop("_block")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise a DataFrame of string and numeric columns, and add a broadcast hint if it fits in `limit` bytes."""
    materialized, metrics = materialize_and_measure(df, size=_size_in_bytes(df))
    return F.broadcast(materialized) if metrics["size"] <= limit else materialized


def broadcast_materialised_if_small(
    df: DataFrame, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `df` fits in `limit` bytes. It should already be materialised, so measuring is cheap."""
    return (
        F.broadcast(df) if df.selectExpr(_size_in_bytes(df)).first()[0] <= limit else df
    )


def anti_join_existing(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`, which may be much larger.

    `existing` is first semi-joined to the keys of `df`, so it is scanned but need not be shuffled.
    """
    matched_keys = existing.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys, list(keys), "left_anti")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches on the columns of `keys_df`.

    The Bloom filter has a bounded size. As it fills up, more false positives reach the downstream join.
    It is sized from `key_count`, or by counting `keys_df` if that is omitted.
    """
    key_count = keys_df.count() if key_count is None else key_count
    num_words = min(key_count // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS)
    hash_expr = key_hash(keys_df.columns)
    word_index = f"pmod(shiftright({hash_expr}, 18), {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    cast_keys = keys_df.select(
        *(
            keys_df[key].try_cast(df.schema[key].dataType).alias(key)
            for key in keys_df.columns
        )
    )
    bloom_filter = materialize(
        cast_keys.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left")
    may_match = f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0"
    return joined.where(may_match).select(*df.columns), joined.where(
        f"NOT ({may_match})"
    ).select(*df.columns)


@dataclass(frozen=True)
class Lookup:
    """A key-value lookup table, materialised once and reused across joins. Null keys never match."""

    key: str
    entries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_col: str, value_col: str) -> "Lookup":
        return cls(
            key_col,
            broadcast_if_small(
                df.where(f"{key_col} IS NOT NULL").select(key_col, value_col)
            ),
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Left join the value column onto `df`. It is null for unmatched keys."""
        return null_safe_join(df, self.entries, [self.key], "left")


def _size_in_bytes(df: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the in-memory size of `df`."""
    string_sizes = [
        f"coalesce(octet_length({column}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
    return f"coalesce(sum({row_bytes}), 0)"
