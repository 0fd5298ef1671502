"""Predict annual sales per listing with a model trained on the sales extract.

Sales are approximately multiplicative, so the model is log-linear: a regression on price, visibility,
outlet type and city tier, plus a regularised effect for each outlet and each item seen in training.
Exponentiating the log-scale prediction gives a median, which minimises the absolute error.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfline.catalogue import (
    CITY_TIERS,
    HAS_IDENTIFIERS,
    LISTING_KEY,
    OUTLET_TYPES,
    SALES_COLUMN,
)
from shelfline.functions.missing import finite_or_null, positive_or_null
from shelfline.functions.numbers import ratio
from shelfline.functions.retail import surrogate_key
from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.operators.joins import null_safe_join, broadcast_materialised_if_small
from shelfline.sources.scratch import materialize_and_measure
from shelfline.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

# A listing is in the holdout set if its surrogate key starts with one of these digits.
HOLDOUT_HASH_PREFIXES = ("0", "1", "2")
IS_HOLDOUT = (
    f"left({surrogate_key(*LISTING_KEY)}, 1) IN ({literals(HOLDOUT_HASH_PREFIXES)})"
)

# Shrinkage strength: the number of zero-valued pseudo-observations added to each effect.
OUTLET_SHRINKAGE = 5
ITEM_SHRINKAGE = 2
RIDGE_PENALTY = 1e-4

FEATURES = {
    "log_price": f"ln({positive_or_null('item_mrp')})",
    "log_visibility": "IF(item_visibility <= 1, ln(item_visibility), NULL)",
    **{
        f"format_{i}": f"double(outlet_type = {literal(label)})"
        for i, label in enumerate(OUTLET_TYPES)
    },
    **{
        f"city_{i}": f"double(outlet_location_type = {literal(label)})"
        for i, label in enumerate(CITY_TIERS)
    },
}
# Cap log-scale predictions so that exp() cannot overflow on extreme prices.
MAX_LOG_SALES = 700


@dataclass(frozen=True)
class SalesModel:
    """Log-linear sales model. Missing features use the training mean; unseen outlets and items have zero effect.

    `intercept` is None if the training data had no positive sales; all predictions are then zero.
    """

    intercept: float | None
    weights: dict[str, float]
    means: dict[str, float]
    outlet_effects: DataFrame
    item_effects: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, store: Store) -> "SalesModel":
        """Train on the listings outside the holdout set and publish the model to the store."""
        eligible_df = history.where(
            f"{HAS_IDENTIFIERS} AND NOT {IS_HOLDOUT} AND {positive_or_null(SALES_COLUMN)} IS NOT NULL"
        )
        train_df, stats = materialize_and_measure(
            eligible_df.select(
                *LISTING_KEY,
                *aliased_columns(log_sales=f"ln({SALES_COLUMN})", **FEATURES),
            ),
            row_count="count(*)",
            **{feature: f"coalesce(avg({feature}), 0D)" for feature in FEATURES},
        )
        means = {feature: stats[feature] for feature in FEATURES}
        intercept, weights = (
            _fit_regression(train_df.fillna(means))
            if stats["row_count"]
            else (None, {})
        )
        with store.update(from_scratch=True) as draft:
            draft.notes["regression"] = {
                "intercept": intercept,
                "weights": weights,
                "means": means,
            }
            _fit_effects(
                with_columns(
                    train_df,
                    residual=f"log_sales - ({_linear_predictor_sql(intercept, weights, means)})",
                ),
                draft,
            )
        return cls.load(draft)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "SalesModel":
        return cls(
            **snapshot.notes["regression"],
            outlet_effects=snapshot.read("outlet_effects"),
            item_effects=snapshot.read("item_effects"),
        )

    def predict(self, catalogue: DataFrame) -> DataFrame:
        """Return one row per listing, with held_out and predicted_sales. Duplicates are averaged on the log scale."""
        features_df = catalogue.where(HAS_IDENTIFIERS).select(
            *LISTING_KEY, *aliased_columns(**FEATURES)
        )
        listings = features_df.groupBy(*LISTING_KEY).agg(
            *aliased_columns(
                base=f"avg({_linear_predictor_sql(self.intercept, self.weights, self.means)})"
            )
        )
        listings = null_safe_join(
            listings, self.outlet_effects, ["outlet_identifier"], "left"
        )
        listings = null_safe_join(
            listings, self.item_effects, ["item_identifier"], "left"
        )
        prediction_expr = f"exp(least(base + coalesce(outlet_effect, 0) + coalesce(item_effect, 0), {MAX_LOG_SALES}))"
        return listings.select(
            *LISTING_KEY,
            *aliased_columns(
                held_out=IS_HOLDOUT,
                predicted_sales="0D" if self.intercept is None else prediction_expr,
            ),
        )


def holdout_error(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the count and mean absolute error of the holdout sales records that have a prediction."""
    actuals = (
        history.select(
            *LISTING_KEY, *aliased_columns(sales=finite_or_null(SALES_COLUMN))
        )
        .dropna()
        .where(IS_HOLDOUT)
    )
    actual_counts = actuals.groupBy(*LISTING_KEY, "sales").count()
    return null_safe_join(
        actual_counts, predictions.where("held_out"), LISTING_KEY
    ).agg(
        *aliased_columns(
            test_rows="coalesce(sum(count), 0)",
            mean_absolute_error=ratio(
                "sum(count * abs(predicted_sales - sales))", "sum(count)"
            ),
        )
    )


def train_and_score(
    history: DataFrame,
    catalogue: DataFrame,
    model_store: Store,
    prediction_store: Store,
) -> DataFrame:
    """Fit and store the model, write its predictions and holdout error, and return the predictions."""
    model = SalesModel.fit(history, model_store)
    with prediction_store.update(from_scratch=True) as draft:
        predictions = draft.replace("predicted_sales", model.predict(catalogue))
        metrics = draft.replace(
            "holdout_error", holdout_error(predictions, history)
        ).collect()[0]
    log.info(
        "Mean absolute error %s on %d held-out rows",
        metrics.mean_absolute_error,
        metrics.test_rows,
    )
    return predictions


def _fit_regression(train_df: DataFrame) -> tuple[float, dict[str, float]]:
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="log_sales", regParam=RIDGE_PENALTY, solver="normal"
    ).fit(assembled_df)
    return model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))


def _fit_effects(residuals: DataFrame, draft: Draft) -> None:
    """Fit outlet effects first, as each outlet has many rows, then fit item effects on the remaining residuals."""
    outlet_effects = draft.replace(
        "outlet_effects",
        residuals.groupBy("outlet_identifier").agg(
            *aliased_columns(
                outlet_effect=f"sum(residual) / (count(*) + {OUTLET_SHRINKAGE})"
            )
        ),
    )
    by_item = null_safe_join(
        residuals,
        broadcast_materialised_if_small(outlet_effects),
        ["outlet_identifier"],
    ).groupBy("item_identifier")
    draft.replace(
        "item_effects",
        by_item.agg(
            *aliased_columns(
                item_effect=f"sum(residual - outlet_effect) / (count(*) + {ITEM_SHRINKAGE})"
            )
        ),
    )


def _linear_predictor_sql(
    intercept: float | None, weights: dict[str, float], means: dict[str, float]
) -> str:
    terms = (
        f"{literal(weight)} * coalesce({name}, {literal(means[name])})"
        for name, weight in weights.items()
    )
    return " + ".join([literal(intercept or 0.0), *terms])
