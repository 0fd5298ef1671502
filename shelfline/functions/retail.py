"""Business rules for labels, prices, shelf space and keys."""

from decimal import Decimal

from shelfline.catalogue import (
    FAT_LABEL_FIXES,
    MID_RANGE_MIN_PRICE,
    OUTLET_TYPES,
    PREMIUM_MIN_PRICE,
    PRICE_TIERS,
)
from shelfline.functions.missing import finite_or_null
from shelfline.functions.numbers import fixed_point
from shelfline.functions.sql import literal, literals


def normalise_fat_label(label: str) -> str:
    """Correct known fat label misspellings by exact match. Other labels are unchanged."""
    when_clauses = " ".join(
        f"WHEN {literal(raw)} THEN {literal(canonical)}"
        for raw, canonical in FAT_LABEL_FIXES.items()
    )
    return f"CASE {label} {when_clauses} ELSE {label} END"


def round_price(mrp: str) -> str:
    """Round a list price to cents."""
    return fixed_point(mrp, 2)


def round_weight(weight: str) -> str:
    """Round a weight to grams (three decimal places)."""
    return fixed_point(weight, 3)


def round_shelf_fraction(visibility: str) -> str:
    """Round a shelf space fraction to four decimal places."""
    return fixed_point(visibility, 4)


def revenue_potential(rounded_price: str, rounded_shelf_fraction: str) -> str:
    """Compute revenue potential as price times shelf fraction, to four decimal places."""
    return f"try_cast({rounded_price} * {rounded_shelf_fraction} AS decimal(20, 4))"


def price_tier(rounded_price: str) -> str:
    """Return the price tier. Any price not below a threshold, including null, falls through to Premium."""
    return _tier_case_expr(rounded_price, MID_RANGE_MIN_PRICE, PREMIUM_MIN_PRICE)


def price_tier_from_mrp(mrp: str) -> str:
    """Return the tier of an unrounded price as if it were rounded to cents, or null if it is not finite."""
    mid_range_min, premium_min = (
        float(limit - Decimal("0.005"))
        for limit in (MID_RANGE_MIN_PRICE, PREMIUM_MIN_PRICE)
    )
    return f"IF({finite_or_null(mrp)} IS NULL, NULL, {_tier_case_expr(mrp, mid_range_min, premium_min)})"


def outlet_type_rank(outlet_type: str) -> str:
    """Rank outlet types from 1 (smallest) to 4 (largest). Null and unknown types get 0."""
    return f"int(coalesce(array_position(array({literals(OUTLET_TYPES)}), {outlet_type}), 0))"


def surrogate_key(*identifiers: str) -> str:
    """Return the hex MD5 of the pipe-delimited identifiers, or null if any of them is null."""
    return "md5(" + " || '|' || ".join(identifiers) + ")"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds between two timestamps, unaffected by daylight saving transitions."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6D"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400D)))"


def _tier_case_expr(amount: str, mid_range_min: float, premium_min: float) -> str:
    budget, mid_range, premium = map(literal, PRICE_TIERS)
    return (
        f"CASE WHEN {amount} < {literal(mid_range_min)} THEN {budget} "
        f"WHEN {amount} < {literal(premium_min)} THEN {mid_range} ELSE {premium} END"
    )
