"""Statistical aggregates that return null when undefined, rather than an error or floating-point noise."""

# A theta sketch retains 2 ** 16 hashes: counts are exact up to that many values, then within about 0.4 percent.
SKETCH_BITS = 16
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def has_variation(value: str) -> str:
    """Check for at least two distinct values. The computed variance of a constant may not be exactly zero."""
    return f"min({value}) < max({value})"


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation. Both inputs must be null on the same rows."""
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {has_variation(x)} AND {has_variation(y)} THEN IF(abs({corr}) > 1, sign({corr}), {corr}) END"


def slope(x: str, y: str) -> str:
    """Compute the least-squares slope of `y` on `x`. Both inputs must be null on the same rows."""
    slope_expr = (
        f"IF({has_variation(y)}, try_divide(covar_pop({x}, {y}), var_pop({x})), 0D)"
    )
    return f"CASE WHEN {has_variation(x)} THEN {slope_expr} END"


def sample_skewness(value: str) -> str:
    """Compute bias-corrected skewness: null for fewer than three values, zero if all values are equal."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / nullif({n} - 2, 0)"
    return f"CASE WHEN {n} >= 3 THEN IF({has_variation(value)}, {corrected}, 0D) END"


def mode_from_counts(value: str, frequency: str) -> str:
    """Return the most frequent non-null value from pre-aggregated counts. Ties go to the smallest value."""
    return f"(min(named_struct('rank', -{frequency}, 'value', {value})) FILTER (WHERE {value} IS NOT NULL)).value"


def approximate_quantiles(value: str, probabilities: str) -> str:
    """Compute approximate quantiles in bounded memory. `probabilities` is a fraction or an array of fractions."""
    return f"percentile_approx({value}, {probabilities}, {QUANTILE_ACCURACY})"


def distinct_sketch(value: str, lg_nom_entries: int = SKETCH_BITS) -> str:
    """Build a mergeable, order-independent theta sketch of the distinct non-null values."""
    return f"theta_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {lg_nom_entries})"


def distinct_estimate(value: str) -> str:
    """Estimate the number of distinct non-null values with a theta sketch."""
    return f"coalesce(theta_sketch_estimate({distinct_sketch(value)}), 0)"
