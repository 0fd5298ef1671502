"""Test the operators against brute-force implementations on random data skewed towards one hot key."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest

from shelfline.operators.clustering import refine_clusters
from shelfline.operators.effects import fit_crossed_effects
from shelfline.operators.joins import (
    Lookup,
    null_safe_join,
    broadcast_if_small,
    salted_join,
    anti_join_existing,
)
from shelfline.operators.ordered import OrderedGroups
from shelfline.operators.ranks import exact_quantiles, quantiles_from_ranks, value_ranks
from shelfline.operators.rows import (
    latest_per_group,
    min_numeric_row_per_group,
    min_row_per_group,
    combine_single_rows,
    top_per_group,
)
from shelfline.operators.similarity import similar_sets
from tests.helpers import (
    collect_by_key,
    plan_of,
    collect_records,
    make_df,
    collect_sorted_tuples,
)

SKEWED_KEYS = ["hot"] * 8 + ["a", "b", "c", None]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def nulls_last(row):
    return [(value is None, value or type(value)()) for value in row]


def test_min_numeric_row_is_exact_at_decimal_bounds(either_session):
    def boundary_values(scale):
        return [
            *(
                Decimal(unscaled).scaleb(-scale)
                for unscaled in (1 - 10**12, 2 - 10**12, 10**12 - 2, 10**12 - 1)
            ),
            None,
        ]

    ascending = list(product(*map(boundary_values, (2, 4, 3))))
    rows = [
        (key, *values)
        for key, pair in enumerate(pairwise(ascending))
        for values in (*pair[::-1], pair[1])
    ]
    df = make_df(
        either_session,
        "key int, a decimal(12, 2), b decimal(12, 4), c decimal(12, 3)",
        rows,
    )
    assert [
        row[1:]
        for row in min_numeric_row_per_group(df, ["key"], "abc")
        .orderBy("key")
        .collect()
    ] == ascending[:-1]


def test_min_numeric_row_selects_whole_row_with_nulls_last(spark):
    rng = random.Random(1)
    rows = [
        (f"k{rng.randrange(60)}", *rng.choices([None, -2, 0, 3], k=3))
        for _ in range(200)
    ]
    result_df = min_numeric_row_per_group(
        make_df(spark, "key string, a int, b int, c int", rows),
        ["key"],
        ["a", "b", "c"],
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (key, *min(group, key=nulls_last)) for key, group in group_by_key(rows).items()
    }


def test_min_row_orders_strings_by_code_point(spark):
    rng = random.Random(2)
    strings = [None, "", "Z", "a", "\uffee", "\U0001f6d2"]
    rows = [
        (
            rng.choice([None, *range(50)]),
            rng.choice(strings),
            rng.choice([None, 1, 2]),
            rng.choice(strings),
        )
        for _ in range(200)
    ]
    result_df = min_row_per_group(
        make_df(spark, "key int, a string, b int, c string", rows),
        ["key"],
        ["a", "b", "c"],
        "b",
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (key, *min(group, key=nulls_last)) for key, group in group_by_key(rows).items()
    }


def test_latest_per_group_preserves_whole_row_including_nulls(spark):
    df = make_df(
        spark,
        "at int, key string, id int, note string",
        [
            (1, "a", 9, "old"),
            (2, "a", 1, "tied"),
            (2, "a", 2, None),
            (0, None, 0, "only"),
        ],
    )
    assert collect_sorted_tuples(latest_per_group(df, ["key"], ["at", "id"])) == [
        (0, None, 0, "only"),
        (2, "a", 2, None),
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id DESC"], 2
    )
    assert collect_sorted_tuples(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "row_number(), 2, Partial" in plan_of(top_df)


def test_combine_single_rows_returns_nulls_for_empty_dataframe(spark):
    assert collect_records(
        combine_single_rows([spark.range(5, 6), spark.range(0).toDF("other")])
    ) == [{"id": 5, "other": None}]


def test_ordered_groups_match_window_semantics(either_session):
    rng = random.Random(3)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.randrange(-5, 9))
        for position in rng.sample(range(999), 300)
    ]
    groups = OrderedGroups.of(
        make_df(either_session, "key string, place int, amount int", rows),
        ["key"],
        ["place"],
    )
    # The filter empties entire slices, so running totals, lag and lead must carry across the gaps.
    result = groups.where("place NOT BETWEEN 300 AND 700").with_totals(amount="amount")
    result = (
        result.with_previous("before", ["place"]).with_next("after", ["place"]).rows
    )

    expected = set()
    for key, group in group_by_key(
        row for row in rows if not 300 <= row[1] <= 700
    ).items():
        positions, amounts = zip(*sorted(group))
        for values in zip(
            positions, accumulate(amounts), [None, *positions], [*positions[1:], None]
        ):
            expected.add((key, sum(amounts), *values))
    columns = (
        "key",
        "total_amount",
        "place",
        "running_amount",
        "before.place AS b",
        "after.place AS a",
    )
    assert set(collect_sorted_tuples(result.selectExpr(*columns))) == expected


def test_ordered_groups_split_only_hot_keys_into_bounded_slices(strained):
    df = strained.range(6000).selectExpr("IF(id % 3 = 0, -1, id % 50) AS key", "id")
    slices_df = OrderedGroups.of(df, ["key"], ["id"]).sliced_rows.drop("id")
    slice_sizes = group_by_key(
        collect_sorted_tuples(slices_df.groupBy(*slices_df.columns).count())
    )
    assert max(size for _, size in slice_sizes.pop(-1)) < 6000 / 8
    assert all(len(group) == 1 for group in slice_sizes.values())


def test_quantiles_match_numpy(either_session):
    rng = random.Random(4)
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice([0.0, 2.5, rng.gauss(0, 50), None]))
        for _ in range(500)
    ]
    rows += [("close", 1e9 + rng.random()) for _ in range(200)]
    rows += [
        ("single", 7.0),
        ("far", -1e300),
        ("far", 1e-300),
        ("far", 1e300),
        ("far", 1.5e300),
        ("none", None),
    ]
    df = make_df(either_session, "key string, value double", rows)
    probabilities = {"least": 0, "q1": 0.25, "middle": 0.5, "q3": 0.75, "most": 1}
    non_null_groups = group_by_key(row for row in rows if row[1] is not None)
    for result_df in (
        exact_quantiles(df, ["key"], "value", probabilities),
        quantiles_from_ranks(
            value_ranks(df, ["key"], "value"), ["key"], "value", probabilities
        ),
    ):
        assert {
            key: list(quantiles) for key, *quantiles in collect_sorted_tuples(result_df)
        } == {
            key: pytest.approx(
                np.quantile(group, list(probabilities.values())), rel=1e-14
            )
            for key, group in non_null_groups.items()
        }


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string", [("a",), (None,), ("b",)])
    right_df = make_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert collect_sorted_tuples(
        null_safe_join(left_df, right_df, ["key"], "left")
    ) == [("a", 1), ("b", None), (None, 2)]


def test_null_safe_join_allows_aqe_skew_join_against_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "string(IF(id % 10 < 8, 0, id % 997)) AS key", "id"
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_hot_key_across_partitions(either_session):
    left_df, right_df = (
        either_session.range(300).selectExpr("id div 300 AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["key"], "a", blocks="300 / 10")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(row_count for _, row_count in collect_sorted_tuples(partition_counts_df))
        < 300 * 300 / 2
    )


def test_broadcast_if_small_respects_size_limit(strained):
    df = strained.range(9)
    lookup_df = strained.range(5).selectExpr("id", "repeat('x', 1000) AS text")
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(lookup_df, limit=6000), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(lookup_df, limit=4000), "id")
    )


def test_anti_join_drops_existing_keys(spark):
    assert collect_sorted_tuples(
        anti_join_existing(
            spark.range(3, 7), spark.range(5).union(spark.range(5)), ["id"]
        )
    ) == [(5,), (6,)]


@pytest.mark.parametrize(
    "long_key", ["x", "x" * 20_000], ids=["short keys", "a long key"]
)
def test_lookup_maps_keys_and_returns_null_for_null_or_missing_key(spark, long_key):
    entries = [
        ("a", 0.1 + 0.2),
        ('it\'s "odd" \\ ${x}', 2.0),
        (long_key, 3.0),
        ("", None),
    ]
    lookup = Lookup.of(
        make_df(spark, "key string, n double", [*entries, (None, 9.0)]), "key", "n"
    )
    expected = {*entries, ("absent", None), (None, None)}
    assert (
        set(
            collect_sorted_tuples(lookup.add_to(make_df(spark, "key string", expected)))
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_sets_match_brute_force_jaccard(strained, threshold):
    rng = random.Random(5)
    base_sets = [rng.sample(range(1, 90), rng.randrange(1, 30)) for _ in range(8)]
    sets = {
        set_id: {0, *(item for item in rng.choice(base_sets) if rng.random() < 0.8)}
        for set_id in range(60)
    }
    sets |= {60: {0}, 61: {0}, 62: {0, 200}, 63: set(range(90))}
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    members_df = make_df(
        strained, "owner int, element int", [*rows, *rows[::3], (None, 0), (60, None)]
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap / union_size >= threshold
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                similar_sets(
                    members_df, "owner", "element", threshold, sets_per_block=4
                )
            )
        )
        == expected
    )


def test_crossed_effects_match_normal_equations_solution(spark):
    rng = random.Random(6)
    # An iterative solver converges slowly on a chain of weakly linked levels.
    rows = [
        (level_a, level_a // 4 + rng.randrange(2), level_a / 9 + rng.random())
        for level_a in list(range(24)) * 40
    ]
    rows += [(30, 9, -4.0)]
    effects_a_df, effects_b_df = fit_crossed_effects(
        make_df(spark, "a int, b int, y double", rows), "a", "b", "y", 5, 1e-4
    )

    design = np.zeros((len(rows), 41))
    for row_index, (level_a, level_b, _) in enumerate(rows):
        design[row_index, [level_a, 31 + level_b]] = 1
    targets = np.array([y for *_, y in rows])
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(41), design.T @ (targets - targets.mean())
    )
    actual = {level: rest for level, *rest in collect_sorted_tuples(effects_a_df)} | {
        31 + level: rest for level, *rest in collect_sorted_tuples(effects_b_df)
    }
    assert actual == {
        level: [count, pytest.approx(expected[level], abs=1e-4)]
        for level, count in enumerate(design.sum(axis=0))
        if count
    }


@pytest.mark.parametrize("distinct_points", [1, 3, 4, 80])
def test_refine_clusters_assigns_nearest_centroid_with_no_empty_clusters(
    spark, distinct_points
):
    rng = random.Random(7)
    points = [(rng.random() ** 3, rng.random()) for _ in range(distinct_points)]
    rows = [
        (point_id, *coords) for point_id, coords in enumerate(points + points[:1] * 40)
    ]
    points_df = make_df(spark, "id int, x double, y double", rows)
    result = collect_by_key(
        refine_clusters(points_df, ["x", "y"], "int(x > y)", 4, 0.005), "id"
    )

    clusters = group_by_key(
        (row["cluster"], row["x"], row["y"]) for row in result.values()
    )
    centroids = {
        cluster: np.mean(members, axis=0) for cluster, members in clusters.items()
    }
    assert len(result) == len(rows)
    assert sorted(clusters) == list(range(1, min(distinct_points, 4) + 1))
    for cluster, members in clusters.items():
        for point in members:
            assert (
                math.dist(point, centroids[cluster])
                <= min(math.dist(point, centroid) for centroid in centroids.values())
                + 0.005
            )
