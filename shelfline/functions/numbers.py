"""Numeric SQL expressions with decimal HALF_UP rounding (ties round away from zero)."""


def fixed_point(number: str, scale: int) -> str:
    """Convert a double to decimal(12, scale), rounding its decimal representation: 1.005 gives 1.01 at scale 2.

    Returns null for non-finite values or on overflow. Spark's cast rounds the string representation, which is correct
    but slow, so it is reserved for values near a tie; other values are rounded in binary with the same result.
    """
    target_type = f"decimal(12, {scale})"
    scaled = f"{number} * {10**scale}D"
    return (
        f"CASE WHEN abs({scaled}) < 1e11D AND abs({scaled} - rint({scaled})) < 0.499D "
        f"THEN cast(cast(bigint(rint({scaled})) AS decimal(12, 0)) * {10**-scale:.{scale}f}BD AS {target_type}) "
        f"ELSE try_cast({number} AS {target_type}) END"
    )


def round_to_whole(amount: str) -> str:
    """Round an exact amount to a whole number and cast it to double."""
    return f"double(round({amount}, 0))"


def rounded_ratio(total: str, count: str, scale: int) -> str:
    """Return `total / count` as a double rounded to `scale` decimal places, or null if the count is zero.

    `total` must be a decimal or an integer. Scaled integer division avoids the double rounding caused by
    rounding an average that Spark has already reduced to a fixed scale.
    """
    scaled = (
        f"(abs({total}) * {2 * 10**scale}BD + {count}) div (2 * nullif({count}, 0))"
    )
    return f"(bigint(sign({total})) * ({scaled}) / {10**scale}D)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return ratio(f"100D * ({numerator})", denominator)


def exact_sums(number: str) -> dict[str, str]:
    """Return the partial aggregates for `exact_mean`, keyed by column name. They can be summed across groups.

    Values below 1000 in magnitude are summed exactly as multiples of 1e-12, split into five-digit chunks to avoid
    overflow. Only the residual, which is zero for most data, is summed in floating point.
    """
    scaled = f"bigint(rint(IF(abs({number}) < 1e3D, {number}, 0D) * 1e12D))"
    return {
        "low_units": f"sum({scaled} % 100000)",
        "middle_units": f"sum({scaled} div {10**5} % 100000)",
        "high_units": f"sum({scaled} div {10**10})",
        "left_over": f"sum({number} - {scaled} / 1e12D)",
        "value_count": f"count({number})",
    }


def exact_mean(number: str, pre_aggregated: bool = False) -> str:
    """Compute the mean of finite doubles from their decimal representations, independent of row order.

    Set `pre_aggregated` if the rows contain the `exact_sums` columns instead of the raw values.
    """
    sums = exact_sums(number)
    low, middle, high, residual, value_count = (
        (f"sum({name})" for name in sums) if pre_aggregated else sums.values()
    )
    total = f"{low} * 1BD + {middle} * {10**5}BD + {high} * {10**10}BD"
    count = f"nullif({value_count}, 0)"
    decimal_mean = f"cast(cast({total} AS decimal(28, 0)) / {count} AS decimal(25, 9)) * 0.000000000001BD"
    return f"double({decimal_mean}) + {residual} / {count}"


def log_bucket(number: str, buckets_per_doubling: int) -> str:
    """Return the log-scale bucket of a finite number. The mapping is monotonically non-decreasing."""
    # The smallest positive double is 2 ** -1074, so the offset keeps logs positive. Zero has no logarithm.
    return f"bigint(sign({number}) * coalesce(log2(abs({number})) + 1075, 0) * {buckets_per_doubling})"


def format_dollars(amount: str) -> str:
    """Format an amount as whole dollars with thousands separators, such as -$1,234."""
    return f"concat(IF(round({amount}) < 0, '-$', '$'), format_number(abs(round({amount})), 0))"
