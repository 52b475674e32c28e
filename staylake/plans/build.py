"""Build all models concurrently, starting each as soon as its upstream models are built."""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.models.star import CALENDAR_FACT, VIEWS, Star
from staylake.operators.frames import union_with_tag
from staylake.plans.calendar_fact import reprocess_fact, update_fact
from staylake.plans.catalog import Catalog
from staylake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each model's upstream dependencies. Models are listed in topological order.
MODEL_INPUTS = {
    **dict.fromkeys(VIEWS, ()),
    "dim_date": (),
    "dim_host": ("stg_hosts",),
    "dim_listing": ("stg_listings",),
    "fct_reviews": ("stg_reviews",),
    "pricing_gap": ("stg_listings", "dim_listing"),
    "fct_calendar_day": ("stg_calendar", "stg_listings", "dim_listing", "dim_host"),
    "est_occupancy": ("fct_reviews", "fct_calendar_day"),
}

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class BuildError(Exception):
    """Raised when some models were not built. `outcomes` maps each model to built, failed or skipped."""

    outcomes: dict[str, str]

    def __str__(self) -> str:
        return ", ".join(
            f"{name} {outcome}"
            for name, outcome in self.outcomes.items()
            if outcome != BUILT
        )


def build_models(
    warehouse: Warehouse,
    star: Star,
    full_refresh: bool = False,
    reprocess_from: date | None = None,
) -> None:
    """Publish the staging views, materialize the marts and quarantine rejected rows.

    New snapshots are merged into the calendar fact incrementally, unless `full_refresh` or
    `reprocess_from` requests a rebuild. If a model fails, its downstream models are skipped and keep
    their existing tables, the remaining models are built, and `BuildError` is raised.
    """

    def materialize(model: str) -> None:
        if model in VIEWS:
            star.publish_view(model)
            if model == "stg_calendar" and (
                full_refresh or not warehouse.exists(CALENDAR_FACT)
            ):
                star.parse_calendar()
        elif model != CALENDAR_FACT.name or full_refresh:
            star.store(warehouse, model)
        elif reprocess_from and warehouse.exists(CALENDAR_FACT):
            reprocess_fact(warehouse, star, reprocess_from)
        else:
            update_fact(warehouse, star)

    def build_model(model: str, dependencies: list[Future[str]]) -> str:
        if any(future.result() != BUILT for future in dependencies):
            return SKIPPED
        try:
            materialize(model)
        except Exception:
            log.exception("Could not build %s", model)
            return FAILED
        return BUILT

    futures: dict[str, Future[str]] = {}
    with ThreadPoolExecutor(len(MODEL_INPUTS)) as pool:
        for model, dependencies in MODEL_INPUTS.items():
            task = inheritable_thread_target(star.spark)(build_model)
            futures[model] = pool.submit(
                task, model, [futures[name] for name in dependencies]
            )
        if built_views := [view for view in VIEWS if futures[view].result() == BUILT]:
            Catalog(warehouse).publish_staging(built_views)
            star.quarantine(warehouse, built_views)

    outcomes = {model: future.result() for model, future in futures.items()}
    if set(outcomes.values()) != {BUILT}:
        raise BuildError(outcomes)


def model_summary(star: Star) -> DataFrame:
    """Return each model's layer, materialization and row count."""
    counts = {
        model: star[model].agg(F.count("*").alias("row_count"))
        for model in MODEL_INPUTS
    }
    is_view = F.col("model").isin(*VIEWS)
    materialization = F.when(is_view, "view").when(
        F.col("model") == CALENDAR_FACT.name, "incremental"
    )
    return union_with_tag("model", counts).select(
        "model",
        F.when(is_view, "staging").otherwise("marts").alias("layer"),
        materialization.otherwise("table").alias("materialized"),
        "row_count",
    )
