"""Compression-based toxicity scoring: a window is flagged if it compresses better with a dictionary trained on toxic
text than with one trained on non-toxic text.

Two design choices make the difference measurable. Each word is encoded as an eight-byte hash, so zstandard matches
whole words rather than coincidental substrings. Each dictionary is trained only on its class's discriminative words,
since even a toxic document is mostly non-toxic text. The byte savings needed to flag a window, and the mapping from
savings density to probability, are calibrated on held-out documents.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.llm.arrays import (
    bounded_slices,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shelfline.llm.steps import (
    SLICE_BYTES,
    Columns,
    checkpoint,
    map_partitions,
    map_texts,
    make_text_udf,
)
from shelfline.llm.texts import Texts, ngram_hashes
from shelfline.operators.rows import top_per_group, union_all
from shelfline.sources.scratch import scratch_scope

# Maximum number of labelled training documents per class, sampled by id hash.
MAX_TRAINING_DOCS = 10_000
# Maximum number of words eligible for the dictionaries, ranked by document frequency in the sample.
MAX_VOCABULARY = 200_000
WINDOW_WORDS = 16
# A text is scored on its most toxic span of this many windows, so its length neither dilutes nor inflates the score.
WINDOWS_PER_SPAN = 24
TOXICITY_THRESHOLD = 0.3

# A word is discriminative for a class if it is at least this many times as frequent there as in the other class.
_MIN_CONTRAST = 8
# Hyperparameter grid: the minimum log-likelihood ratio for a word, and the minimum bytes saved for a window.
_EVIDENCE_LEVELS = (4.0, 6.0, 8.0, 12.0)
_SAVINGS_LEVELS = (2, 4, 8)
_FOLDS = 5
# Pseudo-count of non-toxic windows added to every span, which dampens the scores of very short texts.
_DENSITY_SMOOTHING = 4

_FILLER = b"<filler>" * 6
# The faster strategies miss a few percent of word matches.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 4,
    "min_match": 6,
}


@dataclass(frozen=True)
class Dictionaries:
    """The zstandard dictionaries for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        words: np.ndarray,
        non_toxic_freqs: np.ndarray,
        toxic_freqs: np.ndarray,
        evidence: float,
    ) -> "Dictionaries":
        """Train both dictionaries from each word's per-class document frequency."""
        return cls(
            _train_dictionary(words, toxic_freqs, non_toxic_freqs, evidence),
            _train_dictionary(words, non_toxic_freqs, toxic_freqs, evidence),
        )

    def savings(
        self, offsets: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text window offsets and the bytes the toxic dictionary saves over the non-toxic one per window."""
        window_counts = -(-np.diff(offsets) // WINDOW_WORDS)
        window_starts = np.repeat(
            offsets[:-1], window_counts
        ) + WINDOW_WORDS * concat_ranges(0, window_counts)
        word_bytes = words.tobytes()
        byte_offsets = (8 * np.append(window_starts, offsets[-1])).tolist()
        # zstandard stores a block raw unless it saves several bytes. The filler ensures it does, so one match counts.
        windows = [
            word_bytes[start:end] + _FILLER
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        return lengths_to_offsets(window_counts), _compressed_sizes(
            windows, self.ordinary
        ) - _compressed_sizes(windows, self.toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the savings threshold for flagging a window, and a logistic regression on savings density."""

    dictionaries: Dictionaries
    min_savings: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_docs: int = MAX_TRAINING_DOCS
    ) -> "ToxicityModel":
        """Fit on the documents labelled 1 or 0 in `labels_df` (doc_id, toxic), using at most `max_docs` per class.

        Labels with nulls or no matching document are ignored, and conflicting labels resolve to toxic. Duplicates
        and near-duplicates count once. With no training data, every text scores near 0.
        """
        with scratch_scope():
            sample_df, class_counts = _sample_training_docs(
                docs_df, labels_df, max_docs
            )
            words, doc_freqs = _document_frequencies(sample_df)
            fold_dictionaries = {
                (fold, evidence): Dictionaries.train(
                    words, *(doc_freqs.sum(axis=0) - doc_freqs[fold]), evidence
                )
                for fold, evidence in product(range(_FOLDS), _EVIDENCE_LEVELS)
            }
            is_toxic, densities = _out_of_fold_densities(sample_df, fold_dictionaries)
        # Reweight the sample to match the class distribution of the full label set.
        sample_weights = (
            class_counts / np.maximum(np.bincount(is_toxic, minlength=2), 1)
        )[is_toxic]
        fits = {
            params: _fit_logistic(density, is_toxic, sample_weights)
            for params, density in densities.items()
        }
        evidence, min_savings = min(fits, key=lambda params: fits[params][0])
        return cls(
            Dictionaries.train(words, *doc_freqs.sum(axis=0), evidence),
            min_savings,
            fits[evidence, min_savings][1],
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return doc_id and a `score` from 0 to 1 for each input row, based only on that row's full text.

        A text that is null or has no words scores 0. Other columns are ignored.
        """
        return docs_df.select(
            "doc_id",
            self._scorer(docs_df.sparkSession)(F.expr("binary(text)")).alias("score"),
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below `threshold`, with all their columns. Does not trigger a shuffle."""
        return docs_df.where(
            self._scorer(docs_df.sparkSession)(F.expr("binary(text)")) < threshold
        )

    def _scorer(self, spark: SparkSession) -> Callable[..., Column]:
        def score_texts(texts: Texts) -> pa.Array:
            words = texts.plain_words()
            density = _max_savings_density(
                *self.dictionaries.savings(words.offsets, words.hashes()),
                self.min_savings,
            )
            return pa.array(
                _sigmoid(self.weights[0] + self.weights[1] * density)
                * (words.counts > 0)
            )

        return make_text_udf(spark, score_texts, "double")


def _sample_training_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the training sample (min_hash, fold, toxic, words) and the counts of ids labelled non-toxic and toxic."""

    def hash_words(batch: pa.RecordBatch, texts: Texts) -> Columns:
        words = texts.plain_words()
        hashes = words.hashes()
        hashes_by_doc = np.split(hashes, words.offsets[1:-1])
        min_hashes = np.array(
            [
                ngram_hashes(doc_hashes, min(len(doc_hashes), 5)).min()
                for doc_hashes in hashes_by_doc
            ]
        ).view(np.int64)
        return {
            "toxic": batch["toxic"],
            "min_hash": min_hashes,
            "words": to_list_array(words.offsets, hashes.view(np.int64)),
        }

    valid_labels_df = (
        labels_df.where("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(int(toxic))"))
    )
    valid_labels_df = checkpoint(
        valid_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = np.array(
        valid_labels_df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    class_samples = [
        valid_labels_df.where(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
        for label in (0, 1)
    ]
    labelled_docs_df = docs_df.selectExpr("doc_id", "binary(text) AS text").join(
        F.broadcast(union_all(class_samples)), "doc_id"
    )
    sample_df = map_texts(
        labelled_docs_df, hash_words, "toxic int, min_hash long, words array<long>"
    )
    deduplicated_df = top_per_group(
        sample_df, ["min_hash", "toxic"], ["xxhash64(words)"], 1
    )
    return (
        checkpoint(
            with_columns(deduplicated_df, fold=f"pmod(hash(min_hash), {_FOLDS})")
        ),
        class_counts,
    )


def _document_frequencies(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent words and their document frequencies, indexed by fold, class and word."""
    count_exprs = {
        f"in_{fold}_{label}": f"int(count_if(fold = {fold} AND toxic = {label}))"
        for fold, label in product(range(_FOLDS), (0, 1))
    }
    doc_words_df = sample_df.selectExpr(
        "fold", "toxic", "explode(array_distinct(words)) AS word"
    )
    counts_df = (
        doc_words_df.groupBy("word")
        .agg(*aliased_columns(documents="count(*)", **count_exprs))
        .where("documents > 1")
    )
    table = (
        counts_df.orderBy(F.desc("documents"), "word")
        .limit(MAX_VOCABULARY)
        .drop("documents")
        .toArrow()
    )
    return table["word"].to_numpy(), np.stack(
        [table[name].to_numpy() for name in count_exprs]
    ).reshape(_FOLDS, 2, len(table))


def _train_dictionary(
    words: np.ndarray, class_freqs: np.ndarray, other_freqs: np.ndarray, evidence: float
) -> bytes:
    """Train a dictionary on windows of one class's discriminative words, or return empty bytes if there are none."""
    if not class_freqs.any() or not other_freqs.any():
        return b""
    class_prior = class_freqs.sum() / (class_freqs.sum() + other_freqs.sum())
    total_freqs = np.maximum(class_freqs + other_freqs, 1)
    log_likelihood_ratio = class_freqs * np.log(
        np.maximum(class_freqs, 1) / total_freqs / class_prior
    ) + other_freqs * np.log(
        np.maximum(other_freqs, 1) / total_freqs / (1 - class_prior)
    )
    discriminative_words = words[
        (class_freqs * (1 - class_prior) >= _MIN_CONTRAST * other_freqs * class_prior)
        & (log_likelihood_ratio >= evidence)
    ]
    if not len(discriminative_words):
        return b""
    # The trainer only keeps repeated content, and needs at least a few dozen samples.
    windows = np.resize(
        discriminative_words, (max(len(discriminative_words), 64), WINDOW_WORDS)
    )
    samples = [window.tobytes() for window in windows]
    return zstandard.train_dictionary(
        4096 + 16 * len(discriminative_words), samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _compressed_sizes(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    """Return each window's compressed size. Word hashes look random, so the dictionary's entropy tables are unused."""
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _max_savings_density(
    offsets: np.ndarray, savings: np.ndarray, min_savings: int
) -> np.ndarray:
    """Return each text's maximum savings from flagged windows in any span, divided by the smoothed span length."""
    window_counts = np.diff(offsets)
    cumulative_savings = lengths_to_offsets(savings * (savings >= min_savings))
    text_idx = parent_indices(window_counts)
    max_savings = np.zeros(len(window_counts), np.int64)
    span_ends = np.minimum(
        np.arange(len(savings)) + WINDOWS_PER_SPAN, offsets[text_idx + 1]
    )
    np.maximum.at(
        max_savings, text_idx, cumulative_savings[span_ends] - cumulative_savings[:-1]
    )
    return max_savings / (
        np.minimum(window_counts, WINDOWS_PER_SPAN) + _DENSITY_SMOOTHING
    )


def _out_of_fold_densities(
    sample_df: DataFrame, fold_dictionaries: dict[tuple[int, float], Dictionaries]
) -> tuple[np.ndarray, dict[tuple[float, int], np.ndarray]]:
    """Return the sample's labels and, per grid point, its densities using dictionaries trained on the other folds."""
    param_grid = list(product(_EVIDENCE_LEVELS, _SAVINGS_LEVELS))
    dictionaries_broadcast = sample_df.sparkSession.sparkContext.broadcast(
        fold_dictionaries
    )

    def compute_densities(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for fold in range(_FOLDS):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for row_slice in bounded_slices(
                    from_list_array(fold_batch["words"])[0], SLICE_BYTES // 8
                ):
                    hashed_words = from_list_array(fold_batch["words"][row_slice])
                    savings = {
                        evidence: dictionaries_broadcast.value[fold, evidence].savings(
                            *hashed_words
                        )
                        for evidence in _EVIDENCE_LEVELS
                    }
                    slice_densities = np.column_stack(
                        [
                            _max_savings_density(*savings[evidence], min_savings)
                            for evidence, min_savings in param_grid
                        ]
                    )
                    yield {
                        "min_hash": fold_batch["min_hash"][row_slice],
                        "toxic": fold_batch["toxic"][row_slice],
                        "densities": list(slice_densities),
                    }

    table = map_partitions(
        sample_df,
        compute_densities,
        "min_hash long, toxic int, densities array<double>",
    ).toArrow()
    table = table.sort_by([("min_hash", "ascending"), ("toxic", "ascending")])
    densities = from_list_array(table["densities"].combine_chunks())[1].reshape(
        len(table), len(param_grid)
    )
    return table["toxic"].to_numpy(), dict(zip(param_grid, densities.T))


def _fit_logistic(
    density: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression, weakly regularised towards non-toxic. Return the loss and (intercept, slope)."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * np.sum((weights - prior) ** 2) / 2
        )

    features = np.column_stack([np.ones(len(density)), density])
    l2_penalty = 0.002
    identity = np.eye(2)
    weights = prior = -4 * identity[0]
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probabilities - labels)
        ) + l2_penalty * (weights - prior)
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features + l2_penalty * identity
        newton_step = np.linalg.solve(hessian, gradient)
        if np.abs(newton_step).max() < 1e-6:
            break
        weights = min(
            (weights - newton_step / 4**n_backtracks for n_backtracks in range(4)),
            key=compute_loss,
        )
    return compute_loss(weights), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
