"""Queries that replay a folder of input tables through a streaming job and return its stored output."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake import defaults
from staylake.feeds import CALENDAR, FEEDS, LISTINGS, REVIEWS, Feed
from staylake.ingest.ledger import import_load_log, read_load_log
from staylake.ingest.queries import raw_report
from staylake.models.star import Star
from staylake.sources.dataset import Dataset
from staylake.sources.landing import Landing
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Warehouse
from staylake.streaming import loads, models
from staylake.streaming.replay import replay_arrivals, replay_rows, split_by_time


def _warehouse_with_log(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    import_load_log(warehouse, dataset.load_log())
    return warehouse


def _stream_load(
    spark: SparkSession, data_dir: str, feed: Feed, clock: datetime
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = _warehouse_with_log(dataset)
    replay_arrivals(dataset.landing_files(f"{feed.name}/"), warehouse, [feed], clock)
    return raw_report(warehouse, feed)


def stream_load_calendar(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Return the rows the continuous load ingests from all valid new calendar files."""
    return _stream_load(spark, data_dir, CALENDAR, clock)


def stream_load_listings(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Return the rows the continuous load ingests from all valid new listings files."""
    return _stream_load(spark, data_dir, LISTINGS, clock)


def stream_load_reviews(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Return the rows the continuous load ingests from all valid new reviews files."""
    return _stream_load(spark, data_dir, REVIEWS, clock)


def stream_load_ledger(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Run the three continuous loads concurrently and return the load log entry for each new file."""
    dataset = Dataset(spark, data_dir)
    warehouse = _warehouse_with_log(dataset)
    replay_arrivals(dataset.landing_files(), warehouse, FEEDS, clock)
    log_df = read_load_log(warehouse).filter(F.col("loader") == loads.LOADER)
    return log_df.drop("load_id", "loader", "stored_name")


def stream_load_status(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Return the status of the three loads between triggers, with earlier files processed and later ones pending."""
    dataset = Dataset(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = _warehouse_with_log(dataset)
    first_slice, *later_slices = split_by_time(
        dataset.landing_files(), "modified_at", 2
    )
    landing.deliver(first_slice)
    with ExitStack() as cleanup:
        queries = {}
        for feed in FEEDS:
            queries[feed] = loads.start_load(
                warehouse, landing, feed, lambda: clock, every="7 days"
            )
            cleanup.callback(queries[feed].stop)
        for query in queries.values():
            _await_first_trigger(query)
        for slice_df in later_slices:
            landing.deliver(slice_df)
        return materialize(loads.load_status(warehouse, landing, queries))


def _await_first_trigger(query: StreamingQuery) -> None:
    while not query.status["message"].startswith("Waiting"):
        if query.awaitTermination(0.1):
            return


def _replay_model(
    spark: SparkSession, data_dir: str, model: models.StreamingModel
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    replay_rows(Dataset(spark, data_dir).raw(model.staging.feed), warehouse, model)
    return model.read(warehouse)


def stream_calendar_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar fact table incrementally against fully populated dimensions."""
    timeline = materialize(Star.of(spark, data_dir).listing_timeline)
    return _replay_model(spark, data_dir, models.CalendarFact(timeline))


def stream_calendar_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar row counts and a quality status per load day and snapshot."""
    return _replay_model(spark, data_dir, models.CalendarLoadQuality())


def stream_first_seen_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each review, with its last-seen snapshot and occurrence count."""
    return _replay_model(spark, data_dir, models.FirstSeenReviews())


def stream_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews per listing and month from a stream that contains duplicates."""
    return _replay_model(spark, data_dir, models.MonthlyReviews())


def stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension incrementally from snapshots that arrive out of order."""
    return _replay_model(spark, data_dir, models.ListingHistory())
