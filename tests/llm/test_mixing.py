import re
from collections import Counter
from random import Random

import pytest

from shelfline.llm.mixing import mix_sources
from tests.helpers import (
    assert_same_rows,
    plan_of,
    collect_records,
    collect_sorted_tuples,
)
from tests.llm.corpus import documents, prose

BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def rows():
    random = Random(6)
    sources = ["hot"] * 8 + ["B", "a", "é", "z", None]
    return [
        (n, prose(random, random.randint(1, 60)), random.choice(sources))
        for n in range(400)
    ] + [
        (400, prose(random, 3000), "z"),
        (401, None, "empty"),
        (402, " \n", "a"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), block_words=BLOCK_WORDS)


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mix, rows):
    usage = collect_records(mix.usage())
    sampled_words = Counter()
    for row in usage:
        sampled_words[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert {row["doc_id"]: row["size"] for row in usage} == {
        n: len((text or "").split()) for n, text, _ in rows
    }
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(
        compute_redistributed_targets(rows)
    )
    assert sampled_words == pytest.approx(compute_redistributed_targets(rows), abs=0.5)


def test_blocks_have_fixed_size_and_are_interleaved_proportionally(mix):
    slots = sorted(
        collect_sorted_tuples(mix.pieces.groupBy("slot", "source").sum("words")),
        key=lambda slot: slot[0],
    )
    totals = Counter(source for _, source, _ in slots)
    running_counts = Counter()
    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert (
        max(
            Counter(
                source for _, source, words in slots if words != BLOCK_WORDS
            ).values()
        )
        == 1
    )
    for count, (_, source, _) in enumerate(slots, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * totals[name] / len(slots)) < 4
            for name in totals
        )


def test_each_word_is_sampled_at_most_once_per_epoch(mix):
    words = [
        (row["doc_id"], row["epoch"], row["first_word"] + n)
        for row in collect_records(mix.pieces)
        for n in range(row["words"])
    ]
    assert len(words) == len(set(words))


def test_output_is_deterministic_across_partitionings(strained, mix, rows):
    session = strained.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        mix_sources(documents(session, rows[::-1]), block_words=BLOCK_WORDS).pieces,
        mix.pieces,
    )


def test_plan_has_no_python_udfs_or_nested_loop_joins(mix):
    assert not re.findall(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan_of(mix.usage())
    )


def test_usage_and_whole_documents_handle_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "x"),
            (1, "a b", "x"),
            (1, "c", "x"),
            (None, "d", "x"),
            (2, None, "x"),
            (3, "w " * 400_000, None),
        ],
    )
    mix = mix_sources(docs, volume=1.2)
    assert collect_sorted_tuples(mix.usage(), "doc_id", "size", "taken") == [
        (1, 1, 2),
        (1, 2, 4),
        (2, 0, 0),
        (3, 400_000, 479_997),
        (None, 1, 2),
    ]
    sampled_docs = mix.whole_documents(docs)
    assert sampled_docs.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in sampled_docs.select("doc_id").collect()) == {
        1: 4,
        3: 1,
        None: 2,
    }


@pytest.mark.parametrize("given", [[], [(1, "", "x")]])
def test_handles_empty_corpus_and_empty_text(spark, given):
    assert (
        collect_sorted_tuples(mix_sources(documents(spark, given)).usage())
        == [(1, 0, 0, 0.0, 0, "x")][: len(given)]
    )
