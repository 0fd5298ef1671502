import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from hashlib import md5

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from shelfline.functions import missing, numbers, retail, statistics
from shelfline.functions.sql import literal, quoted
from tests.helpers import INF, NAN, make_df

ROUNDING_EDGE_CASES = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-(10**13), 10**13),
    st.integers(0, 6),
)


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", zip(values))
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("scale", [2, 3, 4])
@given(values=st.lists(st.floats() | ROUNDING_EDGE_CASES, min_size=40, max_size=80))
@example(
    values=[
        69.995,
        1.005,
        -2.675,
        1.0005,
        0.00005,
        -0.00005,
        9999999999.994,
        9999999999.995,
        -0.0,
        5e-324,
    ]
)
def test_fixed_point_rounds_decimal_representation_half_up(spark, scale, values):
    def round_half_up(value):
        if not abs(value) < 1e13:
            return None
        rounded = Decimal(repr(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return rounded if abs(rounded) < 10 ** (12 - scale) else None

    assert evaluate_expression(
        spark, "double", values, numbers.fixed_point("x", scale)
    ) == list(map(round_half_up, values))


@given(
    cases=st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**12)), min_size=20
    )
)
@example(cases=[(37, 2), (-37, 2), (1, 3), (0, 5)])
def test_rounded_ratio_avoids_double_rounding(spark, cases):
    df = make_df(
        spark,
        "total decimal(22, 4), n bigint",
        [(Decimal(unscaled).scaleb(-4), n) for unscaled, n in cases],
    )
    expected = [
        math.copysign(math.floor(Fraction(abs(unscaled), n) + Fraction(1, 2)), unscaled)
        / 1e4
        for unscaled, n in cases
    ]
    assert [
        row[0]
        for row in df.selectExpr(numbers.rounded_ratio("total", "n", 4)).collect()
    ] == expected


@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=40))
@example(
    values=[-1.7e308, -1.0, -5e-324, 0.0, 5e-324, math.nextafter(1, 0), 1.0, 1.7e308]
)
def test_log_bucket_is_monotonic(spark, values):
    buckets = evaluate_expression(
        spark, "double", sorted(values), numbers.log_bucket("x", 128)
    )
    assert buckets == sorted(buckets)


def test_format_dollars_rounds_and_adds_thousands_separators(spark):
    amounts = [1234567.5, -1234.0, -0.2, None]
    assert evaluate_expression(
        spark, "double", amounts, numbers.format_dollars("x")
    ) == ["$1,234,568", "-$1,234", "$0", None]


def test_missing_values_are_normalised_to_null(spark):
    assert evaluate_expression(
        spark, "double", [NAN, INF, -INF, None, 0.0, -1.0], missing.finite_or_null("x")
    ) == [None] * 4 + [0, -1]
    strings = ["", "  ", "NaN", None, "N/A", " NaN", "\t"]
    assert (
        evaluate_expression(spark, "string", strings, missing.non_blank_or_null("x"))
        == [None] * 4 + strings[4:]
    )


def test_price_tier_lower_bounds_are_inclusive(spark):
    prices = [-1.0, 69.994, 69.995, 139.994, 139.995, 140.0]
    tiers = ["Budget", "Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]
    assert evaluate_expression(
        spark, "double", [*prices, None], retail.price_tier(retail.round_price("x"))
    ) == [*tiers, "Premium"]
    assert evaluate_expression(
        spark, "double", [*prices, None, NAN, -1e30], retail.price_tier_from_mrp("x")
    ) == [*tiers, None, None, "Budget"]


def test_normalise_fat_label_replaces_only_exact_matches(spark):
    labels = ["LF", "low fat", "reg", "LOW FAT", "reg ", None]
    assert evaluate_expression(
        spark, "string", labels, retail.normalise_fat_label("x")
    ) == ["Low Fat", "Low Fat", "Regular", *labels[3:]]


def test_unknown_outlet_types_rank_zero(spark):
    outlet_types = ["Grocery Store", "Supermarket Type3", "Kiosk", None]
    assert evaluate_expression(
        spark, "string", outlet_types, retail.outlet_type_rank("x")
    ) == [1, 4, 0, 0]


def test_surrogate_key_is_md5_of_identifiers_and_propagates_nulls(spark):
    keys = evaluate_expression(
        spark, "string", ["é", None], retail.surrogate_key("x", "'O1'")
    )
    assert keys == [md5("é|O1".encode()).hexdigest(), None]


@pytest.mark.parametrize(
    ("values", "skewness"),
    [([1, 2, 3, 10], 1.7636326148), ([0.1] * 7, 0), ([1, 2], None)],
)
def test_sample_skewness_is_bias_corrected(spark, values, skewness):
    assert evaluate_expression(
        spark, "double", values, statistics.sample_skewness("x")
    ) == [pytest.approx(skewness)]


def test_correlation_with_constant_is_null(spark):
    assert evaluate_expression(
        spark, "double", [1, 2, 4], statistics.correlation("x", "0.1D")
    ) == [None]
    assert evaluate_expression(
        spark, "double", [1, 2, 4], statistics.correlation("x", "-3 * x")
    ) == [pytest.approx(-1)]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "line\nbreak", '"', 0.1 + 0.2, 1e-300, -7]
)
def test_sql_literal_round_trips(spark, value):
    assert evaluate_expression(spark, "int", [1], literal(value)) == [value]


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert (
        spark.range(3, 4).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0] == 3
    )
