"""Detect benchmark contamination in training text using BM25 retrieval per passage, then n-gram overlap verification.

Benchmark items are indexed as *entries* of at most 64 words. Documents are split into passages of twice that length
with 50% overlap, so a copied entry is fully contained in at least one passage. Scores are normalised by each entry's
self-score, so one threshold works for both long and short items. A verbatim excerpt may cover too little of an entry
to reach that threshold, so long n-grams are also matched exactly by hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sql import with_columns, literal, aliased_columns
from shelfline.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sorted_unique,
    to_list_array,
)
from shelfline.llm.block_max_wand import BlockMaxIndex
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    skew_join,
    checkpoint,
    checkpoint_and_measure,
    select_keyed_texts,
    pack_keyed_rows,
    make_text_udf,
)
from shelfline.llm.texts import Texts, ngram_hashes
from shelfline.operators.rows import union_all

ENTRY_WORDS = 64
# Minimum number of consecutive matching words that counts towards overlap.
RUN_WORDS = 4
# Shorter items are skipped because their matches are indistinguishable from chance.
MIN_ITEM_WORDS = 8
# The index is broadcast in shards of about this many words, at roughly 100 bytes per word.
WORDS_PER_SHARD = 1_000_000

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1 = 1.2
_B = 0.75

_LEAKS_SQL_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a leak. An item is flagged if the passages whose normalised BM25 score reaches `score`
    cover at least the fraction `overlap` of its question or answer, and at least `words` words (all, if it has fewer).
    An exact match of `run` consecutive words is also flagged, regardless of score and item length.
    """

    score: float = 0.45
    overlap: float = 0.5
    words: int = 13
    run: int = 13


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split `text` and return item_id, question and answer. If there are several sentences, the last is the answer."""
    question_expr = r"regexp_extract(text, '(?s)^(.*[.!?]\\s)\\s*\\S', 1)"
    return with_columns(
        benchmark.select("item_id", "text"),
        question=f"coalesce(nullif({question_expr}, ''), text)",
    ).selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Return one row per input row with doc_id and `leaks`, the benchmark items found in its text, sorted by item_id.

    `items` must have item_id, question and answer. Each leak has the item_id, its best `score`, and the matched
    fractions of the question and the answer (0 if that part is empty). Matching ignores case, whitespace and
    punctuation. Null texts, questions and answers are treated as empty. Items are deduplicated, and other columns
    are ignored.
    """
    rows = _with_leaks(
        docs.select("doc_id", "text"),
        _build_search_udfs(items, thresholds, words_per_shard),
    )
    return rows.selectExpr("row.doc_id", "sort_array(array_distinct(leaks)) AS leaks")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    return (
        _with_leaks(docs, _build_search_udfs(items, thresholds, words_per_shard))
        .where("size(leaks) = 0")
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, search_udfs: Iterator[Callable[..., Column]]
) -> DataFrame:
    """Return each document as a `row` struct with its `leaks`. A single shard needs no shuffle of the documents.

    Each additional shard uses a separate scan, so an executor holds only one shard at a time. The few matches from
    those scans are then joined back.
    """
    first_udf = next(search_udfs, lambda text: F.array().cast(_LEAKS_SQL_TYPE))
    rows = (
        pack_keyed_rows(docs, "binary(text) AS text")
        .withColumn("leaks", first_udf("text"))
        .drop("text")
    )
    shard_leaks = [
        checkpoint(
            select_keyed_texts(docs).select(
                *DOCUMENT_KEY_COLUMNS, F.explode(search_udf("text")).alias("leak")
            )
        )
        for search_udf in search_udfs
    ]
    if not shard_leaks:
        return rows
    extra_leaks = (
        union_all(shard_leaks)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*aliased_columns(more="collect_set(leak)"))
    )
    return with_columns(
        rows.join(extra_leaks, DOCUMENT_KEY_COLUMNS, "left"),
        leaks="coalesce(leaks || more, leaks)",
    )


def _build_search_udfs(
    items: DataFrame, thresholds: LeakThresholds, words_per_shard: int
) -> Iterator[Callable[..., Column]]:
    """Yield one UDF per index shard that returns the leaks in a text. BM25 statistics are global across shards."""

    def hash_words(texts: Texts) -> pa.Array:
        words = texts.plain_words()
        return to_list_array(words.offsets, words.hashes().view(np.int64))

    spark = items.sparkSession
    hash_words_udf = make_text_udf(spark, hash_words, "array<long>")
    qa_pairs = items.selectExpr(
        "bigint(item_id) AS item_id",
        "binary(question) AS question",
        "binary(answer) AS answer",
    )
    qa_pairs = qa_pairs.withColumns(
        {name: hash_words_udf(name) for name in ("question", "answer")}
    ).distinct()
    items = qa_pairs.selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "size(question) AS asked",
        "question || answer AS words",
    )
    items, metrics = checkpoint_and_measure(
        items.where(f"size(words) >= {MIN_ITEM_WORDS}"),
        words="coalesce(sum(size(words)), 0)",
    )
    num_shards = -(-metrics["words"] // words_per_shard)
    postings = _build_postings(items, thresholds.words) if num_shards else None
    for shard in range(num_shards):
        shard_filter = f"pmod(hash(item), {num_shards}) = {shard}"
        searcher = spark.sparkContext.broadcast(
            _ShardSearcher(
                items.where(shard_filter).toArrow(),
                postings.where(shard_filter).toArrow(),
                thresholds.run,
            )
        )
        yield make_text_udf(
            spark,
            partial(
                lambda broadcast, texts: broadcast.value.leaks(texts, thresholds),
                searcher,
            ),
            _LEAKS_SQL_TYPE,
        )


def _build_postings(items: DataFrame, min_words: int) -> DataFrame:
    """Build postings with item, the entry's `start` and `length`, term, and `impact`.

    The impact is the term's fraction of the entry's BM25 self-score. The question and answer are indexed as separate
    entries if both are long enough to count as a leak.
    """
    segments = with_columns(
        items, cut=f"IF(least(asked, size(words) - asked) >= {min_words}, asked, 0)"
    ).selectExpr(
        "item", "words", "stack(2, 0, cut, cut, size(words) - cut) AS (first, count)"
    )
    segments = with_columns(
        segments.where("count > 0"), parts=f"ceil(count / {ENTRY_WORDS})"
    )
    entries = with_columns(segments, part="explode(sequence(0, parts - 1))")
    entries = with_columns(
        entries,
        start="int(first + part * count div parts)",
        length="int((part + 1) * count div parts - part * count div parts)",
    )
    entries, metrics = checkpoint_and_measure(
        entries.selectExpr(
            "item", "start", "length", "slice(words, start + 1, length) AS words"
        ),
        entries="count(*)",
        mean_length="avg(length)",
    )
    terms = entries.selectExpr("item", "start", "length", "explode(words) AS term")
    term_freqs = checkpoint(
        terms.groupBy(*terms.columns).agg(*aliased_columns(tf="count(*)"))
    )
    idf = f"ln(1 + ({metrics['entries']} - count + 0.5D) / (count + 0.5D))"
    length_norm = f"{literal(_K1)} * (1 - {literal(_B)} + {literal(_B)} * length / {literal(metrics['mean_length'])})"
    weighted = with_columns(
        skew_join(
            term_freqs, term_freqs.groupBy("term").count(), ["term"], spread_by="item"
        ),
        weight=f"{idf} * tf * {literal(_K1 + 1)} / (tf + {length_norm})",
    )
    return checkpoint(
        weighted.selectExpr(
            "item",
            "start",
            "length",
            "term",
            "weight / sum(weight) OVER (PARTITION BY item, start) AS impact",
        )
    )


def _runs(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start offset of every word n-gram. N-grams do not cross text boundaries."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return (
        ngram_hashes(hashes, ngram_size)[starts].view(np.int64),
        parent_indices(counts),
        starts,
    )


class _ShardSearcher:
    """Searches texts for the benchmark items in one index shard."""

    def __init__(self, items: pa.Table, postings: pa.Table, ngram_size: int):
        items = items.sort_by("item")
        self._item_ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._offsets, self._words = from_list_array(items["words"].combine_chunks())
        # Entries of similar length have similar impacts, so assigning ids by length keeps the block-max bounds tight.
        entries = np.column_stack(
            [postings[name].to_numpy() for name in ("length", "item", "start")]
        )
        entries, entry_ids = np.unique(entries, axis=0, return_inverse=True)
        self._item_of = np.searchsorted(items["item"].to_numpy(), entries[:, 1])
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(),
            entry_ids.ravel(),
            postings["impact"].to_numpy(),
        )
        ngrams, item_indices, _ = _runs(
            self._words.view(np.uint64), self._offsets, ngram_size
        )
        ngrams, self._holders = np.unique(
            np.column_stack([ngrams, item_indices]), axis=0
        ).T
        self._run_words = ngram_size
        self._holder_offsets = run_offsets(ngrams)
        self._runs = pd.Index(ngrams[self._holder_offsets[:-1]])

    def leaks(self, texts: Texts, thresholds: LeakThresholds) -> pa.Array:
        words = texts.plain_words()
        hashes = words.hashes()
        passage_counts = np.maximum((words.counts - 1) // ENTRY_WORDS, words.counts > 0)
        text_indices = parent_indices(passage_counts)
        starts = words.offsets[text_indices] + ENTRY_WORDS * concat_ranges(
            0, passage_counts
        )
        ends = np.minimum(starts + 2 * ENTRY_WORDS, words.offsets[text_indices + 1])

        offsets, terms = self._queries(hashes, starts, ends)
        candidates = defaultdict(list)
        exact_matches = defaultdict(set)
        for passage, entry, score in self._index.retrieve(
            offsets, terms, thresholds.score
        ):
            candidates[text_indices[passage], self._item_of[entry]].append(
                (score, hashes[starts[passage] : ends[passage]])
            )

        passage_offsets = lengths_to_offsets(passage_counts)
        for text, item, position in self._quotations(hashes, words.offsets):
            exact_matches[text, item].add(
                passage_offsets[text]
                + min(position // ENTRY_WORDS, passage_counts[text] - 1)
            )
        for (text, item), matched_passages in exact_matches.items():
            entries = np.flatnonzero(self._item_of == item)
            for passage in matched_passages:
                score = self._index.scores(
                    terms[offsets[passage] : offsets[passage + 1]], entries
                ).max()
                candidates[text, item].append(
                    (score, hashes[starts[passage] : ends[passage]])
                )

        leaks = [[] for _ in range(len(texts))]
        for (text, item), hits in candidates.items():
            scores, passages = zip(*hits)
            is_matched = self._found_words(item, passages)
            overlaps = [
                part.sum() / max(len(part), 1)
                for part in np.split(is_matched, [self._asked[item]])
            ]
            meets_thresholds = max(
                overlaps
            ) >= thresholds.overlap and is_matched.sum() >= min(
                thresholds.words, len(is_matched)
            )
            if meets_thresholds or (text, item) in exact_matches:
                leaks[text].append(
                    (self._item_ids[item], round(max(scores), 6), *overlaps)
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _queries(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct in-vocabulary term ids as (offsets, values)."""
        terms = self._index.vocabulary.get_indexer(hashes.view(np.int64))
        in_vocab_offsets = lengths_to_offsets(terms >= 0)
        counts = in_vocab_offsets[ends] - in_vocab_offsets[starts]
        pairs = sorted_unique(
            parent_indices(counts) << 32
            | terms[terms >= 0][concat_ranges(in_vocab_offsets[starts], counts)]
        )
        return np.searchsorted(pairs, np.arange(len(starts) + 1) << 32), pairs & (
            2**32 - 1
        )

    def _quotations(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word position in the text) for each exact match of a long n-gram."""
        ngrams, text_indices, starts = _runs(hashes, offsets, self._run_words)
        ngrams = self._runs.get_indexer(ngrams)
        for hit in np.flatnonzero(ngrams >= 0):
            for item in self._holders[
                self._holder_offsets[ngrams[hit]] : self._holder_offsets[
                    ngrams[hit] + 1
                ]
            ]:
                yield text_indices[hit], item, starts[hit] - offsets[text_indices[hit]]

    def _found_words(self, item: int, passages: tuple[np.ndarray, ...]) -> np.ndarray:
        """Return a boolean mask of the item's words that are covered by an n-gram found in any of the passages."""
        item_ngrams = ngram_hashes(
            self._words[self._offsets[item] : self._offsets[item + 1]].view(np.uint64),
            RUN_WORDS,
        )
        passage_ngrams = {
            ngram
            for passage in passages
            for ngram in ngram_hashes(passage, RUN_WORDS).tolist()
        }
        return (
            np.convolve(
                [ngram in passage_ngrams for ngram in item_ngrams.tolist()],
                np.ones(RUN_WORDS),
            )
            > 0
        )
