"""Logistic regression for the probability that an open night is closed in the listing's next calendar.

The features are the night's lead time, its seasonality, and the current occupancy of its month and
of the whole calendar. All of them are known on the snapshot date.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.analytics.availability import with_previous_calendar
from staylake.learning.training import IS_HOLDOUT, publish_model_card, save_model
from staylake.models.staging import LISTING_GRAIN
from staylake.operators.quantiles import with_running_count
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Warehouse

NAME = "night_pickup"

_LEAD_DAYS_EXPR = "datediff(calendar_date, snapshot_date)"
_FEATURES = {
    "years_ahead": f"{_LEAD_DAYS_EXPR} / 365D",
    "log_days_ahead": f"asinh({_LEAD_DAYS_EXPR})",
    "season_sine": "sin(month(month_start) * pi() / 6)",
    "season_cosine": "cos(month(month_start) * pi() / 6)",
    "month_fullness": "month_fullness",
    "calendar_fullness": "calendar_fullness",
}


def build_monthly_labels(monthly_masks: DataFrame) -> DataFrame:
    """Build bitmasks of the open days later closed (`taken`) or still open (`left`) per listing, snapshot and month."""
    calendar_window = Window.partitionBy(*LISTING_GRAIN)
    closed_count, open_count = (
        F.sum(F.bit_count(column)).over(calendar_window) + 1
        for column in ("closed", "open")
    )
    monthly_masks = monthly_masks.withColumn(
        "fullness", F.log(closed_count / open_count)
    )
    return with_previous_calendar(monthly_masks, "fullness").selectExpr(
        "listing_id",
        "previous_snapshot AS snapshot_date",
        "month_start",
        f"{IS_HOLDOUT} AS is_holdout",
        "was_open & closed AS taken",
        "was_open & open AS left",
        "ln((bit_count(was_closed) + 1) / (bit_count(was_open) + 1)) AS month_fullness",
        "was_fullness AS calendar_fullness",
    )


def _explode_nights(monthly_labels: DataFrame) -> DataFrame:
    return (
        monthly_labels.withColumn("day", F.expr("explode(sequence(0, 30))"))
        .filter("getbit(taken | left, day) = 1")
        .selectExpr(
            "*",
            "date_add(month_start, day) AS calendar_date",
            "getbit(taken, day) = 1 AS was_closed",
        )
    )


def fit(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on `build_monthly_labels` output, one example per night. Return None if there are none."""
    examples = _explode_nights(train_df).withColumn(
        "label", F.col("was_closed").cast("double")
    )
    if examples.isEmpty():
        return None
    examples = examples.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    return LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(examples)


def score(
    monthly_labels: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score each night in `build_monthly_labels` output. The probability is 0.5 if there is no model.

    The model is applied as a column expression to avoid the per-night vector that `transform` needs.
    """
    log_odds = F.lit(0.0)
    if model is not None:
        terms = zip(model.coefficients, _FEATURES.values(), strict=True)
        log_odds = sum(
            (F.expr(expr) * float(weight) for weight, expr in terms),
            F.lit(model.intercept),
        )
    prob = (1 / (1 + F.exp(-log_odds))).alias("close_probability")
    return _explode_nights(monthly_labels).select(
        *LISTING_GRAIN, "calendar_date", "was_closed", "is_holdout", prob
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute the holdout row count, Brier score and exact ROC AUC, counting ties as half."""
    class_counts = (
        scored.filter("is_holdout")
        .groupBy("is_holdout", F.col("close_probability").alias("chance"))
        .agg(
            F.count_if("was_closed").alias("taken"),
            F.count_if(~F.col("was_closed")).alias("count"),
        )
    )
    # `count` is the number of negatives (nights still open) at this probability; `reached` includes lower ones too.
    return with_running_count(class_counts, ["is_holdout"], "chance").selectExpr(
        "coalesce(sum(taken + count), 0) AS holdout_rows",
        "sum(taken * pow(1 - chance, 2) + count * pow(chance, 2)) / sum(taken + count) AS brier_score",
        "try_divide(sum(taken * (reached - count / 2)), double(sum(taken)) * sum(count)) AS roc_area",
    )


def train_and_score(warehouse: Warehouse, monthly_masks: DataFrame) -> DataFrame:
    """Train on `monthly_availability_masks`, save the model and its model card, and score with the saved model."""
    monthly_labels = materialize(build_monthly_labels(monthly_masks))
    model = fit(monthly_labels.filter("NOT is_holdout"))
    path = save_model(warehouse, NAME, model) if model else None
    scored = score(monthly_labels, LogisticRegressionModel.load(path) if path else None)
    publish_model_card(warehouse, NAME, path, evaluate_holdout(scored))
    return scored
