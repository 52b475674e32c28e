"""Spark session configuration for snapshot data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_STEPS = 16

# These settings only affect performance, never results.
DEFAULT_SPARK_CONF = {
    # Calendars compress to about a byte per row, so Spark's minimum split size of 4 MB would assign
    # millions of rows to one core while the others idle.
    "spark.sql.files.openCostInBytes": "128k",
    # The rows of a hot key compress far better than others, so its partition is much more skewed in rows
    # than in bytes. Spark's default skew thresholds would split it too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    app_name: str = "staylake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster settings come from `spark-submit` or from `settings`.

    `DEFAULT_SPARK_CONF` applies to the keys that neither of them sets.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        # Without this, Spark averages block sizes above 2,000 shuffle partitions and fails to detect skew.
        "spark.shuffle.accurateBlockSkewedFactor": "5",
        # Recording the Python call site of every column expression doubles planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A build compiles several hundred classes, and the subsequent checks reuse many of them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    set_conf_defaults(spark, DEFAULT_SPARK_CONF)
    return spark


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `set_conf_defaults` for the duration of a `with` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
