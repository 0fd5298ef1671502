import random

import pytest

from shelfline.plans.cleaning.repairs import clean
from shelfline.plans.marts.build import build_marts
from shelfline.plans.marts.star import DerivedStarSchema, read_star_schema
from shelfline.plans.merchandising import queries, rankings, shelf
from shelfline.sources.tables import read_table
from shelfline.sql_statements import statement
from tests.helpers import data_dir, make_input_df, listing, collect_sorted_tuples


def allocate_shelves_by_bisection(facts):
    """Reallocate shelf space for one outlet's (price, shelf) pairs by bisecting on the scale factor."""

    def allocate(factor):
        return [
            min(max(factor * price, current / 2), current * 2)
            for price, current in facts
        ]

    low = 0.0
    high = 1e9
    total = sum(current for _, current in facts)
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(allocate(mid)) < total else (low, mid)
    return allocate(high)


def test_abc_class_uses_cumulative_share_of_preceding_items(spark):
    prices = {"a": 800.0, "b": 150.0, "c": 25.0, "d": 25.0, "worthless": 0.0}
    star = DerivedStarSchema(
        make_input_df(
            spark, [listing(item, item_mrp=price) for item, price in prices.items()]
        )
    )
    assert collect_sorted_tuples(
        rankings.abc_classes(star), "item_id", "place", "cumulative_share", "abc_class"
    ) == [
        ("a", 1, 0.8, "A"),
        ("b", 2, 0.95, "B"),
        ("c", 3, 0.975, "C"),
        ("d", 4, 1.0, "C"),
    ]


def test_sample_weights_sum_to_eligible_fact_count(spark):
    star = read_star_schema(spark, data_dir("sf0.001"))
    weights = [
        weight
        for (weight,) in collect_sorted_tuples(
            shelf.scatter_sample(star, per_stratum=3), "sample_weight"
        )
    ]
    assert sum(weights) == pytest.approx(star.facts.dropna().count())
