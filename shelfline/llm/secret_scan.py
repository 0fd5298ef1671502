"""Detect credentials in text: high-recall regexes find candidates, and a random forest filters out false positives."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sql import aliased_columns
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    checkpoint,
    checkpoint_and_measure,
    take_columns,
    select_keyed_texts,
    map_partitions,
    map_texts,
)
from shelfline.llm.texts import Texts
from shelfline.sources.scratch import create_scratch_folder

# The forest is trained on at most this many labelled findings, sampled by content hash.
MAX_TRAINING_ROWS = 10_000
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 5000
MAX_CONTEXT_VOCABULARY = 150
SECRET_THRESHOLD = 0.5

# A candidate is a value assigned to a credential-like name, a password in a URL, or a long base64-like token.
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:passw(?:or)?d|pwd|secret|token|credentials?|[_ -]key|apikey)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
_PATTERN = (
    _SECRET_ASSIGNMENT_PATTERN
    + r"""([^\s"']{6,})|://[^\s:/@]{1,64}:([^\s/@]{4,256})@|([A-Za-z0-9+/_-]{20,}={0,2})"""
)
_CANDIDATE = re.compile(_PATTERN, re.ASCII)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")

_FINDING_COLUMNS = ("path", "before", "value", "after")
_FINDING_SCHEMA = ", ".join(f"{name} string" for name in _FINDING_COLUMNS)
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 3)
        for byte in range(256)
    ]
)


def find_candidates(docs: DataFrame, path: str = "NULL") -> DataFrame:
    """Return one row per candidate secret: the document's id and keys, `start` and `end` in code points, and the fields
    needed for manual labelling: the `path` (an SQL expression), the `value`, and the text `before` and `after` it.

    Null and empty texts yield no candidates. Duplicate rows yield duplicate candidates, and other columns are ignored.
    """

    def extract_candidates(batch: pa.RecordBatch, texts: Texts) -> Columns:
        strings, candidates = texts.to_strings(), []
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(strings, _PATTERN)
        ).to_pylist():
            text = strings[row_index].as_py()
            for match in _CANDIDATE.finditer(text):
                start, end = match.span(match.lastindex)
                if not (match[3] and _PLAIN_WORD.fullmatch(match[3])):
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    candidates.append(
                        (
                            row_index,
                            start,
                            end,
                            before,
                            text[start:end],
                            text[end : end + CONTEXT_CHARS],
                        )
                    )
        row_indices, *columns = map(list, zip(*candidates)) if candidates else [[]] * 6
        return {
            **take_columns(
                batch,
                ["doc_id", *DOCUMENT_KEY_COLUMNS, "path"],
                np.array(row_indices, np.int64),
            ),
            **dict(zip(("start", "end", "before", "value", "after"), columns)),
        }

    schema = f"doc_id long, doc_key long, text_key int, start long, end long, {_FINDING_SCHEMA}"
    return map_texts(
        select_keyed_texts(docs, f"string({path}) AS path"), extract_candidates, schema
    )


@dataclass(frozen=True)
class SecretScanner:
    """A random forest classifier and its feature dictionary. If `forest` is None, every candidate scores `constant`."""

    forest: PipelineModel | None
    dictionary: Sequence[str] = ()
    constant: float = 1.0

    @classmethod
    def fit(
        cls, findings: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
    ) -> "SecretScanner":
        """Train on labelled candidates with the columns path, before, value, after and `is_secret`.

        Rows without a value or label are dropped, other nulls become empty strings, and rows are deduplicated. If all
        labels agree, every candidate gets that label. With no labels, every candidate is classified as a secret.
        """
        labelled_df = findings.where(
            "value <> '' AND is_secret IS NOT NULL"
        ).selectExpr(
            *(f"coalesce({name}, '') AS {name}" for name in _FINDING_COLUMNS),
            "double(boolean(is_secret)) AS label",
        )
        row_hash = F.xxhash64(*labelled_df.columns)
        sample_df, metrics = checkpoint_and_measure(
            labelled_df.distinct().orderBy(row_hash).limit(max_rows),
            share="coalesce(avg(label), 1)",
        )
        if metrics["share"] in (0, 1):
            return cls(None, constant=metrics["share"])

        non_secret_text = (
            "lower(concat_ws(' ', before, IF(label = 0, value, ''), after))"
        )
        dictionary = _most_frequent_words(
            sample_df,
            f"regexp_extract_all({non_secret_text}, '[a-z]{{4,24}}', 0)",
            DICTIONARY_WORDS,
        )
        # The forest's random sampling depends on partitioning, so sort the bounded sample in a single partition.
        features_df = checkpoint(
            _with_features(sample_df, dictionary)
            .repartition(1)
            .sortWithinPartitions(row_hash)
        )
        context_vocabulary = _most_frequent_words(
            features_df, "clues", MAX_CONTEXT_VOCABULARY
        ) or [""]
        feature_stages = [
            CountVectorizerModel.from_vocabulary(
                context_vocabulary, "clues", "clue_vector", binary=True
            ),
            VectorAssembler(inputCols=["shape", "clue_vector"], outputCol="features"),
        ]
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=10, featureSubsetStrategy="0.2", seed=seed
        )
        # Save and reload the model: a fresh one references its training data and session, which cannot be serialised.
        model_path = f"{create_scratch_folder(findings.sparkSession, 'model')}/forest"
        classifier.fit(
            PipelineModel(feature_stages).transform(features_df.coalesce(1))
        ).save(model_path)
        return cls(
            PipelineModel(
                [*feature_stages, RandomForestClassificationModel.load(model_path)]
            ),
            dictionary,
        )

    def classify(self, findings: DataFrame) -> DataFrame:
        """Add the `probability` that each finding from `find_candidates` is a secret."""
        if self.forest is None:
            return findings.withColumn("probability", F.lit(float(self.constant)))
        predictions_df = self.forest.transform(
            _with_features(findings, self.dictionary)
        )
        return predictions_df.select(
            *findings.columns, vector_to_array("probability")[1].alias("probability")
        )

    def scan(self, docs: DataFrame, path: str = "NULL") -> DataFrame:
        """Return one row per candidate, without its text: doc_id, start, end, probability and is_secret."""
        return self.classify(find_candidates(docs, path)).selectExpr(
            "doc_id",
            "start",
            "end",
            "probability",
            f"probability >= {SECRET_THRESHOLD} AS is_secret",
        )

    def redact(
        self, docs: DataFrame, path: str = "NULL", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Return each input row's doc_id and `text`, with every secret replaced by `mask`. Null text becomes empty."""

        def mask_secrets(batch: pa.RecordBatch, texts: Texts) -> Columns:
            masked = []
            for text, boundaries in zip(
                texts.to_strings().to_pylist(), batch["edges"].to_pylist()
            ):
                boundaries = [0, *sorted(boundaries or []), len(text)]
                masked.append(
                    mask.join(
                        text[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    )
                )
            return {"doc_id": batch["doc_id"], "text": masked}

        secrets_df = self.classify(find_candidates(docs, path)).where(
            f"probability >= {SECRET_THRESHOLD}"
        )
        boundaries_df = checkpoint(
            secrets_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                *aliased_columns(edges="flatten(collect_set(array(start, end)))")
            )
        )
        return map_texts(
            select_keyed_texts(docs).join(boundaries_df, DOCUMENT_KEY_COLUMNS, "left"),
            mask_secrets,
            "doc_id long, text string",
        )


def _most_frequent_words(df: DataFrame, words: str, limit: int) -> list[str]:
    """Return the top `limit` words in the array expression `words` by row frequency, excluding those in only one row."""
    counts = (
        df.selectExpr(f"explode(array_distinct({words})) AS word")
        .groupBy("word")
        .count()
        .where("count > 1")
    )
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(limit)]


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add each finding's numeric feature vector (`shape`) and context tokens (`clues`)."""
    schema = f"{findings.schema.toNullable().toDDL()}, shape array<double>, clues array<string>"
    features_df = map_partitions(
        findings, partial(_extract_features, dictionary=dictionary), schema
    )
    vector_metadata = {"ml_attr": {"num_attrs": len(_shape_features("x", None))}}
    return features_df.withColumn("shape", array_to_vector("shape")).withMetadata(
        "shape", vector_metadata
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], dictionary: Sequence[str]
) -> Iterator[Columns]:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()
    for batch in batches:
        paths, left_contexts, values, right_contexts = (
            batch[name].fill_null("").to_pylist() for name in _FINDING_COLUMNS
        )
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "shape": [_shape_features(value, automaton) for value in values],
            "clues": list(
                map(_context_features, paths, left_contexts, values, right_contexts)
            ),
        }


def _shape_features(value: str, dictionary: ahocorasick.Automaton | None) -> np.ndarray:
    """Compute the value's length, entropy, dictionary coverage and character transition frequencies."""
    byte_values = np.frombuffer(value.encode(), np.uint8)
    lowered = value.lower()
    is_covered = np.zeros(max(len(lowered), 1), bool)
    for end_index, length in dictionary.iter(lowered) if dictionary else ():
        is_covered[end_index + 1 - length : end_index + 1] = True
    frequencies = np.unique(byte_values, return_counts=True)[1] / max(
        len(byte_values), 1
    )
    classes = _CHAR_CLASS_BY_BYTE[byte_values]
    deltas = np.diff(byte_values)
    transitions = [
        *np.bincount(4 * classes[:-1] + classes[1:], minlength=16),
        np.sum(deltas == 0),
        np.sum(deltas == 1),
    ]
    return np.append(
        [len(value), -frequencies @ np.log2(frequencies), is_covered.mean()],
        np.divide(transitions, max(len(deltas), 1)),
    )


def _context_features(path: str, before: str, value: str, after: str) -> list[str]:
    """Return context tokens for the words in the path, the two nearest words on each side, and the value's prefix."""
    return [
        *(f"path:{word}" for word in _WORD.findall(path.lower())),
        *(f"before:{word}" for word in _WORD.findall(before.lower())[-2:]),
        *(f"after:{word}" for word in _WORD.findall(after.lower())[:2]),
        f"begins:{value[:3].lower()}",
    ]
