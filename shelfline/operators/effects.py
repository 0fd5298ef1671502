"""Ridge regression on two crossed factors of arbitrary cardinality.

Given the effects of one factor, those of the other are simply shrunken means. Substituting these leaves a
sparse linear system in a single factor, which is solved with the Chronopoulos-Gear variant of preconditioned
conjugate gradients: one Spark job per step, with only a few sums returned to the driver.
"""

from pyspark.sql import DataFrame

from shelfline.functions.sql import with_columns, literal, aliased_columns
from shelfline.operators.joins import null_safe_join, broadcast_materialised_if_small
from shelfline.sources.scratch import materialize_and_measure, run_with_scratch_cleanup

MAX_ITERATIONS = 500


def fit_crossed_effects(
    df: DataFrame,
    major_col: str,
    minor_col: str,
    value_col: str,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Fit one effect per level of `major_col` and of `minor_col` to the mean-centred `value_col`.

    The effects minimise the squared errors plus `penalty` times the squared effects, and each is within
    `tolerance` of the exact solution. Input columns must be non-null. Returns one DataFrame per factor, with the
    columns level, observations and effect. `minor_col` should be the factor with the lower cardinality.
    """
    penalty_sql = literal(float(penalty))
    cells = df.groupBy(*aliased_columns(major=major_col, minor=minor_col)).agg(
        *aliased_columns(n="count(*)", total=f"sum({value_col})")
    )
    major_df = cells.groupBy("major").agg(
        *aliased_columns(major_n="sum(n)", major_total="sum(total)")
    )
    cells, metrics = materialize_and_measure(
        null_safe_join(cells, major_df, ["major"]),
        mean="try_divide(sum(total), sum(n))",
    )
    mean = literal(metrics["mean"] or 0.0)
    cells = with_columns(
        cells,
        total=f"total - n * {mean}",
        major_total=f"major_total - major_n * {mean}",
        pull=f"n / (major_n + {penalty_sql})",
    )

    minor_df = run_with_scratch_cleanup(
        lambda: _solve_minor_effects(cells, penalty_sql, tolerance).select(
            "minor", "observations", "effect"
        )
    )
    cells_with_effects = null_safe_join(
        cells,
        broadcast_materialised_if_small(minor_df.select("minor", "effect")),
        ["minor"],
    )
    major_df = cells_with_effects.groupBy("major").agg(
        *aliased_columns(
            observations="sum(n)",
            effect=f"sum(total - n * effect) / (sum(n) + {penalty_sql})",
        )
    )
    return major_df.withColumnRenamed("major", "level"), minor_df.withColumnRenamed(
        "minor", "level"
    )


def _solve_minor_effects(
    cells: DataFrame, penalty_sql: str, tolerance: float
) -> DataFrame:
    """Solve for the minor factor's effects with preconditioned conjugate gradients.

    The system matrix has a non-negative inverse and row sums `margin`, so the error of every effect is
    at most max(abs(residual) / margin). This bound is the convergence criterion.
    """
    error_bound = "max(abs(residual) / margin)"
    state, initial_metrics = materialize_and_measure(
        cells.groupBy("minor").agg(
            *aliased_columns(
                observations="sum(n)",
                diagonal=f"sum(n - n * pull) + {penalty_sql}",
                margin=f"{penalty_sql} * (1 + sum(pull))",
                residual="sum(total - pull * major_total)",
                effect="0D",
                direction="0D",
                image="0D",
            )
        ),
        error=error_bound,
    )
    error = initial_metrics["error"] or 0.0
    prev_gamma = None
    prev_alpha = None

    for _ in range(MAX_ITERATIONS):
        if error <= tolerance:
            return state
        state, dot_products = materialize_and_measure(
            _with_matrix_vector_product(
                cells, with_columns(state, guess="residual / diagonal"), penalty_sql
            ),
            energy="sum(residual * guess)",
            curvature="sum(product * guess)",
        )
        gamma = dot_products["energy"]
        delta = dot_products["curvature"]
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = (
            gamma / (delta - beta * gamma / prev_alpha) if prev_alpha else gamma / delta
        )
        direction = f"(guess + {literal(beta)} * direction)"
        direction_product = f"(product + {literal(beta)} * image)"
        state = with_columns(
            state,
            direction=direction,
            image=direction_product,
            effect=f"effect + {literal(alpha)} * {direction}",
            residual=f"residual - {literal(alpha)} * {direction_product}",
        ).drop("guess", "product")
        error = state.selectExpr(error_bound).collect()[0][0]
        prev_gamma = gamma
        prev_alpha = alpha
    raise ArithmeticError(
        f"The effects are still up to {error} off after {MAX_ITERATIONS} steps"
    )


def _with_matrix_vector_product(
    cells: DataFrame, state: DataFrame, penalty_sql: str
) -> DataFrame:
    """Add `product`, the system matrix times the `guess` column, by aggregating per major and then per minor level."""
    cells_with_vector = null_safe_join(
        cells,
        broadcast_materialised_if_small(state.select("minor", "guess")),
        ["minor"],
    )
    major_sums = cells_with_vector.groupBy("major").agg(
        *aliased_columns(gathered="sum(n * guess)")
    )
    minor_sums = (
        null_safe_join(cells, major_sums, ["major"])
        .groupBy("minor")
        .agg(*aliased_columns(returned="sum(pull * gathered)"))
    )
    joined = state.join(minor_sums, "minor")
    return with_columns(
        joined, product=f"(observations + {penalty_sql}) * guess - returned"
    ).drop("returned")
