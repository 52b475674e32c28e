"""Reader for a folder of input tables: the three raw tables, the load log and the archived landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import FEEDS, Feed

LOAD_LOG_SCHEMA = (
    "load_id bigint, file_name string, table_name string, status string, row_count bigint, "
    "row_parsed bigint, first_error_message string, last_load_time timestamp_ntz"
)
LANDING_FILES_SCHEMA = "path string, modified_at timestamp_ntz, body string"


class Dataset:
    """Reads `<data_dir>/<table>.parquet`, a file or a folder of files, with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._data_dir}/{table}.parquet"
        )

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(feed.raw_name, feed.raw_schema)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def load_log(self) -> DataFrame:
        """Return one row per file load attempt."""
        return self._read("load_log", LOAD_LOG_SCHEMA)

    def landing_files(self, prefix: str = "") -> DataFrame:
        """Return one row per landing zone object with its decompressed content, optionally filtered by path prefix."""
        objects_df = self._read("landing_files", LANDING_FILES_SCHEMA)
        return (
            objects_df.filter(objects_df["path"].startswith(prefix))
            if prefix
            else objects_df
        )
