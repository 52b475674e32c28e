"""Predict a fair nightly price from listing attributes using ridge regression on log price.

Neighbourhood cardinality is unbounded, so categorical effects are stored in tables and joined to
the listings. These effects and the numeric coefficients are estimated by backfitting: each is
fitted in turn to the residuals of the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.learning.training import IS_HOLDOUT, publish_model_card, save_model
from staylake.operators.dedup import latest_snapshot
from staylake.operators.joins import null_safe_join
from staylake.operators.quantiles import exact_median
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Warehouse

NAME = "fair_price"

_CATEGORICAL_COLUMNS = ["neighbourhood", "room_type", "property_type"]
_COUNT_COLUMNS = ["accommodates", "bedrooms", "beds", "minimum_nights"]
_NUMERIC_FEATURES = {
    f"log_{column}": f"log1p(greatest({column}, 0))" for column in _COUNT_COLUMNS
}
_NUMERIC_FEATURES |= {
    f"no_{column}": f"double({column} IS NULL)" for column in _COUNT_COLUMNS
}

# Shrink each effect towards zero with this pseudo-count of average listings to regularize rare categories.
_PRIOR_WEIGHT = 1.0

# Clip predictions to the range that a price column can hold.
_LOG_PRICE_RANGE = (math.log(0.01), math.log(1e8))


@dataclass
class PriceModel:
    """A `regression` on the numeric features, plus an `effect` lookup table per categorical column."""

    regression: PipelineModel
    effects: dict[str, DataFrame]

    def save(self, path: str) -> None:
        self.regression.save(path)
        for column, effect_table in self.effects.items():
            effect_table.write.parquet(f"{path}/effects/{column}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        effects = {
            column: spark.read.parquet(f"{path}/effects/{column}")
            for column in _CATEGORICAL_COLUMNS
        }
        return cls(PipelineModel.load(path), effects)


def _with_features(listings: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add the numeric features and `level`, the sum of categorical effects. Unseen categories contribute zero."""
    df = listings.selectExpr(
        "*",
        "0D AS level",
        *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
    )
    for column, effect_table in effects.items():
        df = null_safe_join(df, effect_table, [column], "left")
        df = df.withColumn("level", F.col("level") + F.zeroifnull("effect")).drop(
            "effect"
        )
    return df


def fit(train_df: DataFrame, num_iterations: int = 3) -> PriceModel | None:
    """Fit the model on listings, whose prices must be positive. Return None if the input is empty."""
    if not (row_count := train_df.count()):
        return None
    stages = [
        VectorAssembler(inputCols=list(_NUMERIC_FEATURES), outputCol="features"),
        LinearRegression(regParam=_PRIOR_WEIGHT / row_count, standardization=False),
    ]
    smoothed_mean = F.expr(
        f"sum(ln(price) - level - prediction) / (count(*) + {_PRIOR_WEIGHT}) AS effect"
    )
    effects = {}
    for _ in range(num_iterations):
        partial_residuals = _with_features(train_df, effects).withColumn(
            "label", F.expr("ln(price) - level")
        )
        regression = Pipeline(stages=stages).fit(partial_residuals)
        for column in _CATEGORICAL_COLUMNS:
            effects.pop(column, None)
            predictions = regression.transform(_with_features(train_df, effects))
            effects[column] = materialize(
                predictions.groupBy(column).agg(smoothed_mean)
            )
    return PriceModel(regression, effects)


def score(listings: DataFrame, model: PriceModel | None) -> DataFrame:
    """Add `predicted_price`, rounded to cents. It defaults to 1 if there is no model."""
    if model is None:
        return listings.withColumn("predicted_price", F.lit(1.0))
    lower_bound, upper_bound = map(F.lit, _LOG_PRICE_RANGE)
    price = F.round(
        F.exp(
            F.greatest(lower_bound, F.least(upper_bound, F.expr("prediction + level")))
        ),
        2,
    )
    predictions = model.regression.transform(_with_features(listings, model.effects))
    return predictions.select(*listings.columns, price.alias("predicted_price"))


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute log error for the model and for a training-median baseline."""
    price_counts = (
        scored.filter("NOT is_holdout").groupBy("is_holdout", "price").count()
    )
    median = (
        exact_median(price_counts, ["is_holdout"], "price")
        .agg(F.max("median"))
        .scalar()
    )
    errors = scored.filter("is_holdout").select(
        F.abs(F.log("predicted_price") - F.log("price")).alias("model"),
        F.abs(F.log(median) - F.log("price")).alias("baseline"),
    )
    return errors.selectExpr(
        "count(*) AS holdout_rows",
        "avg(model) AS model_error",
        "avg(baseline) AS baseline_error",
    )


def train_and_score(warehouse: Warehouse, listing_snapshots: DataFrame) -> DataFrame:
    """Train on the latest snapshot, save the model and its model card, and score with the saved model."""
    listings = materialize(
        latest_snapshot(listing_snapshots)
        .filter("price > 0")
        .selectExpr(
            "listing_id",
            "price",
            f"{IS_HOLDOUT} AS is_holdout",
            *_CATEGORICAL_COLUMNS,
            *_COUNT_COLUMNS,
        )
    )
    model = fit(listings.filter("NOT is_holdout"))
    path = save_model(warehouse, NAME, model) if model else None
    scored = score(listings, PriceModel.load(warehouse.spark, path) if path else None)
    publish_model_card(warehouse, NAME, path, evaluate_holdout(scored))
    return scored.drop(*_CATEGORICAL_COLUMNS, *_COUNT_COLUMNS)
