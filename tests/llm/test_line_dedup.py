from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from shelfline.llm.line_dedup import LineIndex, remove_repeated_lines
from shelfline.llm.perfect_hash import PerfectHash
from shelfline.llm.queries import repeated_line_report
from shelfline.llm.statements import REPEATED_LINE_REPORT
from tests.helpers import assert_same_rows, data_dir, plan_of, collect_records
from tests.llm.corpus import documents, prose, run_statement

DEDUP_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [2**20, -1], ids=["in place", "at the shards"]
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for _, rank, lines in ranked_docs:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)
    min_ranks = {
        line: min(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 10 and len(ranks) >= min_documents
    }
    for doc_id, rank, lines in ranked_docs:
        keep_mask = [min_ranks.get(normalize(line), rank) == rank for line in lines]
        deduplicated_text = "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        yield doc_id, deduplicated_text, len(lines), tuple(
            n for n, keep in enumerate(keep_mask) if not keep
        )


@pytest.mark.parametrize("count", [0, 1, 63, 20_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(
        PerfectHash(perfect_hash.bits, perfect_hash.level_sizes).slots(keys)
    ) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 512


@DEDUP_STRATEGIES
@pytest.mark.parametrize("min_documents", [2, 4])
def test_line_dedup_matches_brute_force(strained, broadcast_bytes, min_documents):
    rng = Random(5)
    line_pool = [prose(rng, rng.randint(0, 4)) for _ in range(300)]
    rows = [
        (n, "\n".join(["a very common line", *rng.choices(line_pool, k=5)]))
        for n in range(10, 210)
    ] + [
        (1, None),
        (2, ""),
        (3, "only twice here\nonly twice here\n"),
        (4, " Ten Points\r\nNine éééé\nÉÉÉÉÉÉÉÉÉÉ"),
        (5, "\vten points\f\nnine éééé\néééééééééé"),
        (6, "ten points\nof one id alone"),
        (6, "ten points\nof one id alone"),
        (6, "of one id alone"),
        (None, "of one id alone"),
        (7, "ten points\n" * 150_000 + "x" * 500_000),
    ]
    deduplicated = remove_repeated_lines(
        documents(strained, rows),
        min_documents=min_documents,
        lines_per_shard=50,
        broadcast_bytes=broadcast_bytes,
    )
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], tuple(row["dropped"]))
        for row in collect_records(deduplicated)
    ) == Counter(brute_force_line_dedup(rows, min_documents))


@DEDUP_STRATEGIES
@pytest.mark.parametrize("rows", [[], [(1, "nothing here repeats")]])
def test_empty_index_drops_no_lines(spark, broadcast_bytes, rows):
    deduplicated = remove_repeated_lines(
        documents(spark, rows), broadcast_bytes=broadcast_bytes
    )
    assert [(row.doc_id, row.text) for row in deduplicated.collect()] == rows


@pytest.mark.parametrize(
    "options", [{}, {"places_bytes": -1}], ids=["places sent", "places joined"]
)
def test_large_index_rescans_texts_once_and_shuffles_only_if_many_lines_are_dropped(
    strained, options
):
    rows = [
        (n % 40 or None, f"only in number {n}\nshared by a few {n % 7}")
        for n in [*range(50), 30, 30]
    ]
    docs = documents(strained, rows).localCheckpoint()
    deduplicated = remove_repeated_lines(docs, broadcast_bytes=-1, **options)
    assert plan_of(deduplicated).count(") MapInArrow") == 1 and (
        "Exchange" in plan_of(deduplicated)
    ) == bool(options)
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], tuple(row["dropped"]))
        for row in collect_records(deduplicated)
    ) == Counter(brute_force_line_dedup(rows, 2))


def test_unique_lines_do_not_add_shards_to_small_index(spark, monkeypatch):
    shard_counts = []
    monkeypatch.setattr(
        LineIndex,
        "probe_in_place",
        lambda index, texts, *_: shard_counts.append(index.shard_count) or texts,
    )
    rows = [(n, f"only in number {n}\na very common line") for n in range(200)]
    remove_repeated_lines(documents(spark, rows), lines_per_shard=10)
    assert shard_counts == [1]


def test_report_matches_reference_sql_without_join_or_shuffle(spark):
    report = repeated_line_report(spark, data_dir("sf0.01"))
    assert "Join" not in plan_of(report) and "Exchange" not in plan_of(report)
    assert_same_rows(report, run_statement(REPEATED_LINE_REPORT, data_dir("sf0.01")))
