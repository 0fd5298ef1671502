"""Weighted source mixing with a low-discrepancy schedule, in pure Spark SQL.

Each source's documents are shuffled, concatenated across epochs and split into blocks with a fixed word count. The
mix is a sequence of slots. Slot i is assigned to the source whose cumulative weight interval contains the i-th van
der Corput point, and a source's k-th slot gets its k-th block in shuffled order. Any contiguous range of the mix
then matches the target proportions to within a few blocks, which random sampling does not guarantee.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.llm.steps import (
    NULL_ID_SENTINEL,
    checkpoint,
    checkpoint_and_measure,
    deduplicate_by_key,
    pack_keyed_rows,
)
from shelfline.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    broadcast_materialised_if_small,
)
from shelfline.session import get_shuffle_partitions

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 1024

_WORD_COUNT_EXPR = r"bigint(regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+'))"
_ROW_KEY_EXPR = "xxhash64(doc_id, source IS NULL, source, coalesce(text, ''))"
_SHUFFLE_BITS = 63
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Mix:
    """A corpus mix, represented as three DataFrames.

    `documents` has doc_id, row_key, source and size in words. `sources` has source, source_size, weight and target.
    `pieces` is the mix itself, to be read in slot and block_offset order. Each row is a document segment of length
    `words`, starting at `first_word`, in a given `epoch`. Slot numbers are not contiguous.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source-level source_size and target, sampled words (`taken`) and source."""
        with_source_stats = null_safe_join(self._taken(), self.sources, ["source"])
        return with_source_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs` with all their columns, repeated once per occurrence in the mix.

        A document truncated by its source's target counts if at least half of it is sampled. Rows with the same id,
        source and text are deduplicated first, even if their other columns differ.
        """
        repeat_counts = self._taken().where("taken > 0 AND 2 * taken >= size")
        repeat_counts = repeat_counts.select(
            "row_key",
            *aliased_columns(
                doc_key=f"coalesce(doc_id, {NULL_ID_SENTINEL})",
                times="int(round(taken / size))",
            ),
        )
        join_keys = ["row_key", "doc_key"]
        deduplicated = deduplicate_by_key(
            pack_keyed_rows(docs, f"{_ROW_KEY_EXPR} AS row_key"), join_keys
        )
        return deduplicated.join(repeat_counts, join_keys).selectExpr(
            "inline(array_repeat(row, times))"
        )

    def _taken(self) -> DataFrame:
        join_keys = ["row_key", "doc_id"]
        sampled_words = self.pieces.groupBy(*join_keys).agg(
            *aliased_columns(taken="sum(words)")
        )
        return with_columns(
            null_safe_join(self.documents, sampled_words, join_keys, "left"),
            taken="coalesce(taken, 0)",
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Sample `volume` times the corpus's word count, weighted by `source`, using each word at most `max_epochs` times.

    `weights` are assigned round-robin to the sources in code point order, nulls last. A source's shortfall is
    redistributed among the others by weight. Each source contributes its target, rounded to a whole word, and the
    result is deterministic regardless of input partitioning. Null and empty texts have size 0 and are never sampled.
    Rows are deduplicated on id, source and text, with a null id treated as a regular value. Other columns are ignored.
    """
    if (
        not weights
        or min(weights) <= 0
        or volume < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "The weights, max_epochs and block_words must be positive, and the volume not negative"
        )
    doc_sizes = docs.selectExpr(
        "doc_id", f"{_ROW_KEY_EXPR} AS row_key", "source", f"{_WORD_COUNT_EXPR} AS size"
    )
    documents = checkpoint(doc_sizes.distinct())
    sources = with_columns(
        _compute_source_targets(documents, weights, volume, max_epochs),
        quota="bigint(round(target))",
    )
    sources = with_columns(
        sources, blocks=f"(quota + {block_words - 1}) div {block_words}"
    )
    sources = with_columns(
        sources,
        blocks_before=f"sum(blocks) OVER (ORDER BY source_no {_CUMULATIVE_FRAME}) - blocks",
    )
    sources, totals = checkpoint_and_measure(
        sources, blocks="coalesce(sum(blocks), 0)", sources="count(*)"
    )
    sources = broadcast_materialised_if_small(sources)

    segments = checkpoint(
        _split_into_blocks(documents, sources, max_epochs, block_words, seed)
    )
    blocks = segments.where("block_offset = 0").selectExpr(
        "source_no", "block", _shuffle_key(seed, "source_no, block")
    )
    blocks = _with_exclusive_prefix_sums(
        blocks, ["shuffle", "block"], _SHUFFLE_BITS, turn="1L"
    ).drop("shuffle")
    slots = _schedule_slots(sources, totals["blocks"], totals["sources"])
    scheduled = segments.join(
        blocks.join(slots, ["source_no", "turn"]), ["source_no", "block"]
    )
    return Mix(
        documents,
        sources.select("source", "source_size", "weight", "target"),
        scheduled.select(
            "slot",
            "block_offset",
            "source",
            "doc_id",
            "row_key",
            "epoch",
            "first_word",
            "words",
        ),
    )


def _compute_source_targets(
    documents: DataFrame, weights: Sequence[float], volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling. The window functions only see one row per source.

    Sources are exhausted in order of supply / weight. For each source, assuming all earlier ones are exhausted gives
    a candidate level (words per unit of weight) for the rest. The highest candidate is the true level.
    """
    sources = documents.groupBy("source").agg(*aliased_columns(source_size="sum(size)"))
    sources = with_columns(
        sources, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    sources = with_columns(
        sources,
        weight=f"array({literals(map(float, weights))})[source_no % {len(weights)}]",
        supply=f"{max_epochs} * source_size",
    )
    cumulative_window = (
        f"OVER (ORDER BY supply / weight, source_no {_CUMULATIVE_FRAME})"
    )
    remaining_words = f"{literal(float(volume))} * sum(source_size) OVER () - (sum(supply) {cumulative_window} - supply)"
    remaining_weight = f"sum(weight) OVER () - sum(weight) {cumulative_window} + weight"
    sources = with_columns(sources, level=f"({remaining_words}) / ({remaining_weight})")
    return with_columns(
        sources, target="least(double(supply), weight * max(level) OVER ())"
    ).drop("level", "supply")


def _split_into_blocks(
    documents: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Split documents into the segments that fill each source's blocks, up to its quota."""
    with_quotas = null_safe_join(documents.where("size > 0"), sources, ["source"])
    doc_epochs = with_columns(
        with_quotas, epoch=f"explode(sequence(0, {max_epochs - 1}))"
    ).where("epoch * source_size < quota")
    doc_epochs = doc_epochs.selectExpr("*", _shuffle_key(seed, "epoch, row_key"))
    doc_spans = _with_exclusive_prefix_sums(
        doc_epochs,
        ["shuffle", "row_key", "doc_id"],
        _SHUFFLE_BITS,
        within=["epoch"],
        start="size",
    )
    doc_spans = with_columns(doc_spans, start="epoch * source_size + start").where(
        "start < quota"
    )
    doc_spans = with_columns(doc_spans, stop="least(start + size, quota)")
    segments = with_columns(
        doc_spans,
        block=f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))",
    )
    start_expr = f"greatest(start, block * {block_words})"
    end_expr = f"least(stop, (block + 1) * {block_words})"
    return segments.select(
        "source",
        "source_no",
        "block",
        "doc_id",
        "row_key",
        "epoch",
        *aliased_columns(
            block_offset=f"{start_expr} % {block_words}",
            first_word=f"{start_expr} - start",
            words=f"{end_expr} - {start_expr}",
        ),
    )


def _schedule_slots(
    sources: DataFrame, block_count: int, source_count: int
) -> DataFrame:
    """Assign slots to sources and number them within each source (`turn`).

    Scaled by 2**bits, the first 2**bits van der Corput points are the bit-reversal permutation of the slot numbers.
    A source whose interval length equals its block count therefore gets exactly that many slots.
    """
    bits = max(block_count - 1, 1).bit_length()
    bit_reversal_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    # Match points to intervals with a binned range join, using about as many equal-width bins as there are sources.
    bin_size = block_count // max(source_count, 1) + 1
    points = sources.sparkSession.range(2**bits).selectExpr(
        "id AS slot", f"{bit_reversal_expr} AS point"
    )
    source_bins = sources.where("blocks > 0").selectExpr(
        "source_no",
        "blocks",
        "blocks_before",
        f"explode(sequence(blocks_before div {bin_size}, (blocks_before + blocks - 1) div {bin_size})) AS cell",
    )
    join_condition = f"cell = point div {bin_size} AND point >= blocks_before AND point < blocks_before + blocks"
    slots = points.join(broadcast_if_small(source_bins), F.expr(join_condition)).select(
        "slot", "source_no"
    )
    return _with_exclusive_prefix_sums(slots, ["slot"], bits, turn="1L")


def _with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    bits: int,
    within: Sequence[str] = (),
    **value_exprs: str,
) -> DataFrame:
    """Add a per-source exclusive prefix sum of each expression, without sorting a whole source in one task.

    The first `order_by` column is uniformly distributed over `bits` bits, so its leading bits split a source into
    equal-sized buckets. Prefix sums are computed within each bucket, then offset by the totals of earlier buckets.
    """
    bucket_bits = min(get_shuffle_partitions(df.sparkSession).bit_length() + 1, bits)
    group_keys = ["source_no", *within]
    bucketed = with_columns(df, band=f"shiftright({order_by[0]}, {bits - bucket_bits})")
    bucket_keys = [*group_keys, "band"]
    cross_bucket_window = (
        f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY band {_CUMULATIVE_FRAME})"
    )
    in_bucket_window = f"OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {', '.join(order_by)} {_CUMULATIVE_FRAME})"
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *aliased_columns(**{name: f"sum({expr})" for name, expr in value_exprs.items()})
    )
    bucket_offsets = with_columns(
        bucket_totals,
        **{name: f"sum({name}) {cross_bucket_window} - {name}" for name in value_exprs},
    )
    prefix_sums = {
        name: f"{name} + sum({expr}) {in_bucket_window} - {expr}"
        for name, expr in value_exprs.items()
    }
    return with_columns(bucketed.join(bucket_offsets, bucket_keys), **prefix_sums).drop(
        "band"
    )


def _shuffle_key(seed: int, columns: str) -> str:
    return f"shiftrightunsigned(xxhash64({seed}, {columns}), {64 - _SHUFFLE_BITS}) AS shuffle"
