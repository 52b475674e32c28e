"""Shared training utilities: the holdout split and model persistence in the warehouse."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Split by listing to avoid leakage: no model is evaluated on a listing it was trained on.
IS_HOLDOUT = "listing_id % 5 = 0"


def get_model_card_table(model_name: str) -> Table:
    """Return the one-row table that records a model's path and holdout metrics."""
    return Table("learning", f"{model_name}_card")


def save_model(warehouse: Warehouse, model_name: str, model: Model) -> str:
    """Save a fitted model alongside its earlier versions, and return its path."""
    path = f"{warehouse.root.url}/learning/{model_name}/{uuid4().hex}"
    model.save(path)
    return path


def publish_model_card(
    warehouse: Warehouse, model_name: str, path: str | None, metrics: DataFrame
) -> None:
    """Store and log a model's single row of holdout `metrics`. `path` is None if no model was trained."""
    model_card = metrics.withColumn("model_path", F.lit(path).cast("string"))
    log.info(
        "%s: %s",
        model_name,
        warehouse.store(get_model_card_table(model_name), model_card).first().asDict(),
    )
