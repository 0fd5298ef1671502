"""Sales driver analysis: price and visibility regressions per outlet type, and crossed item and outlet effects."""

from pyspark.sql import DataFrame

from shelfline.catalogue import SALES_COLUMN
from shelfline.functions.missing import finite_or_null, positive_or_null
from shelfline.functions.numbers import ratio
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.functions.statistics import has_variation
from shelfline.operators.effects import fit_crossed_effects

MIN_REGRESSION_ROWS = 10
# Price and visibility are treated as collinear when 1 - r^2 between them is at most this threshold.
COLLINEARITY_THRESHOLD = 1e-12

EFFECT_PENALTY = 5.0
EFFECT_TOLERANCE = 0.0009


def sales_regression(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of sales on price and visibility for each outlet type.

    With two regressors the normal equations have a closed form, so one aggregation fits all outlet types.
    """
    observations = history.select(
        "outlet_type",
        *aliased_columns(
            p=positive_or_null("item_mrp"),
            v=positive_or_null("item_visibility"),
            s=finite_or_null(SALES_COLUMN),
        ),
    ).dropna()
    moments = (
        observations.groupBy("outlet_type")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                mean_p="avg(p)",
                mean_v="avg(v)",
                mean_s="avg(s)",
                pp="var_pop(p)",
                vv="var_pop(v)",
                pv="covar_pop(p, v)",
                ps=f"IF({has_variation('s')}, covar_pop(p, s), 0D)",
                vs=f"IF({has_variation('s')}, covar_pop(v, s), 0D)",
                ss=f"IF({has_variation('s')}, var_pop(s), NULL)",
                regressors_vary=f"{has_variation('p')} AND {has_variation('v')}",
            )
        )
        .where(f"row_count >= {MIN_REGRESSION_ROWS}")
    )
    determinant = "pp * vv - pv * pv"
    safe_determinant = f"IF(regressors_vary AND {determinant} > {COLLINEARITY_THRESHOLD}D * pp * vv, {determinant}, NULL)"
    coefficients = with_columns(
        moments,
        price_coef=ratio("ps * vv - vs * pv", safe_determinant),
        visibility_coef=ratio("vs * pp - ps * pv", safe_determinant),
    )
    return coefficients.selectExpr(
        "outlet_type",
        "row_count",
        "mean_s - price_coef * mean_p - visibility_coef * mean_v AS intercept",
        "price_coef",
        "visibility_coef",
        f"{ratio('price_coef * ps + visibility_coef * vs', 'ss')} AS r_squared",
    )


def item_outlet_effects(history: DataFrame) -> DataFrame:
    """Estimate item and outlet effects on log sales relative to the mean, each controlling for the other.

    The penalty shrinks each effect towards zero, equivalent to adding five pseudo-observations at the mean.
    """
    observations = history.select(
        "item_identifier",
        "outlet_identifier",
        *aliased_columns(log_sales=f"ln({positive_or_null(SALES_COLUMN)})"),
    ).dropna()
    item_effects, outlet_effects = fit_crossed_effects(
        observations,
        "item_identifier",
        "outlet_identifier",
        "log_sales",
        EFFECT_PENALTY,
        EFFECT_TOLERANCE,
    )
    effects = item_effects.selectExpr("'item' AS entity", "*").unionByName(
        outlet_effects.selectExpr("'outlet' AS entity", "*")
    )
    return effects.withColumnRenamed("level", "entity_id")
