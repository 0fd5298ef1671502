from itertools import combinations
from random import Random

import pytest

from shelfline.llm import jaccard_join
from shelfline.llm.components import connected_components
from shelfline.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from shelfline.llm.queries import near_duplicate_report
from shelfline.llm.statements import NEAR_DUPLICATE_REPORT
from tests.helpers import assert_same_rows, data_dir, make_df, collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, prose, run_statement


def min_node_per_component(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingle_sets(texts, words=5):
    tokenized = [text.encode().lower().split() for text in texts]
    return [
        {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]


def brute_force_jaccard_clusters(texts, words=5, percent=80):
    sets = shingle_sets(texts, words)
    component_ids = min_node_per_component(
        range(len(sets)),
        (
            (a, b)
            for (a, x), (b, y) in combinations(enumerate(sets), 2)
            if x and 100 * len(x & y) >= percent * len(x | y)
        ),
    )
    return [(n, len(shingles), component_ids[n]) for n, shingles in enumerate(sets)]


def test_connected_components_of_chain_and_star_graphs_across_tasks(strained):
    nodes = Random(9).sample(range(-(10**6), 10**6), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:398]),
        (nodes[398], nodes[399]),
    ]
    components = connected_components(
        make_df(strained, "a long, b long", [*edges, *edges[:5], (5, 5)]),
        edges_per_task=100,
    )
    assert components.count() == len(nodes)
    assert min_node_per_component(
        nodes, collect_sorted_tuples(components)
    ) == min_node_per_component(nodes, edges)


@pytest.mark.parametrize(
    ("words", "percent", "group_sets"),
    [(5, 80, 256), (5, 80, 4), (5, 80, 1), (2, 55, 3)],
)
def test_components_match_brute_force_for_any_group_size(
    strained, words, percent, group_sets
):
    rng = Random(group_sets)
    base_text = prose(rng, 150)
    shared_passage = prose(rng, 60)
    mutated_text = prose(rng, 120)
    texts = []
    for _ in range(60):
        mutated_text = replace_random_words(
            rng, mutated_text, rng.choice([1, 2, 2, 3, 4])
        )
        texts += [mutated_text, replace_random_words(rng, base_text, rng.randint(1, 6))]
        texts.append(f"{prose(rng, rng.randint(3, 25))} {shared_passage}")
    for num_words in range(5, 65):
        text = prose(rng, num_words)
        texts += [
            text,
            f"{text} {prose(rng, (num_words - words + 1) // 4 + rng.randint(0, 1))}",
        ]
    rng.shuffle(texts)
    components = near_duplicate_components(
        documents(strained, enumerate(texts)), words, percent, group_sets
    )
    assert sorted(collect_sorted_tuples(components)) == brute_force_jaccard_clusters(
        texts, words, percent
    )


def test_large_cluster_avoids_all_pairs_group_comparison(spark, monkeypatch):
    pair_counts = []
    original_open = jaccard_join._open
    monkeypatch.setattr(
        jaccard_join,
        "_open",
        lambda groups, pairs, percent: (
            pair_counts.append(pairs.count()) or original_open(groups, pairs, percent)
        ),
    )
    rng = Random(10)
    base_text = prose(rng, 200)
    docs = documents(
        spark, [(n, replace_random_words(rng, base_text, 1)) for n in range(3200)]
    )
    assert collect_sorted_tuples(
        near_duplicate_components(docs, group_sets=16).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 5 * 3200 / 16


def test_near_deduplication_handles_edge_case_rows(spark):
    rng = Random(11)
    long_text = prose(rng, 300_000)
    docs = documents(
        spark,
        [
            (1, None),
            (2, " \n"),
            (2, " \n"),
            (3, "A b"),
            (4, "a\tB"),
            (4, "a\tB"),
            (4, "a b c"),
            (5, "É"),
            (6, "é"),
            (None, "é"),
            (None, "alone"),
            (7, long_text),
            (8, replace_random_words(rng, long_text, 100)),
            (9, "x " * 50),
            (10, ""),
        ],
    )
    assert collect_sorted_tuples(
        near_duplicate_components(docs), "doc_id", "component_id"
    ) == [
        (1, 1),
        (10, 10),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (4, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 7),
        (9, 9),
        (None, 6),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for doc_id, in collect_sorted_tuples(deduplicated, "doc_id")] == [
        1,
        10,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        None,
    ]


def test_pairs_match_brute_force_within_and_across_groups(strained):
    rng = Random(12)
    base_text = prose(rng, 150)
    mutated_text = prose(rng, 120)
    texts = []
    for num_words in range(5, 65):
        mutated_text = replace_random_words(rng, mutated_text, rng.randint(1, 3))
        text = prose(rng, num_words)
        texts += [
            base_text,
            replace_random_words(rng, base_text, rng.randint(1, 4)),
            mutated_text,
        ]
        texts += [
            text,
            f"{text} {prose(rng, (num_words - 4) // 4 + rng.randint(0, 1))}",
        ]
    rng.shuffle(texts)
    sets = shingle_sets(texts)
    first_ids = [sets.index(shingles) for shingles in sets]
    pairs = [
        *combinations(sorted(set(first_ids)), 2),
        *((first_id, n) for n, first_id in enumerate(first_ids) if first_id < n),
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    expected = [
        (a, b, n_shared, n_union, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 100 * n_shared >= 80 * n_union
    ]
    assert sorted(
        collect_sorted_tuples(
            similar_pairs(documents(strained, enumerate(texts)), group_sets=8)
        )
    ) == sorted(expected)


def test_similar_pairs_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_004)))
    docs = documents(
        spark,
        [
            (1, None),
            (2, " \n"),
            (10, ""),
            (3, "A b"),
            (3, "A b"),
            (4, "a\tB"),
            (4, "a\tB"),
            (5, "É"),
            (6, "é"),
            (None, "é"),
            (8, long_text),
            (7, f"{long_text} more"),
            (9, "a b c d e f g h"),
            (9, "a b c d e f g h i"),
        ],
    )
    assert sorted(
        collect_sorted_tuples(
            similar_pairs(docs), "first_id", "doc_id", "n_shared", "n_union"
        )
    ) == [(3, 4, 1, 1), (6, None, 1, 1), (7, 8, 300_000, 300_001), (9, 9, 4, 5)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0
    assert similar_pairs(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        near_duplicate_report(spark, folder),
        run_statement(NEAR_DUPLICATE_REPORT, folder),
    )
