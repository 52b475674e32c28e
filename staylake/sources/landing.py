"""The landing zone, where snapshot files arrive as `<feed>/dt=YYYY-MM-DD/<name>.csv.gz`.

Files are represented as DataFrame rows, so listing, filtering, validation and reading are all
distributed. Spark's built-in file listing is not used, because it skips empty files and names such as `_a`.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, Feed
from staylake.functions.dates import timestamp_ntz_literal
from staylake.operators.frames import create_local_df
from staylake.session import preferring
from staylake.sources import snapshot_csv
from staylake.sources.folders import HadoopFolder
from staylake.sources.scratch import scratch_path

# An object store accepts any path, but a file system cannot represent an empty or very long segment,
# `..`, or a folder that is also a file. `deliver` hex-encodes such a segment after the first marker,
# and splits a long one across subfolders prefixed with the second.
_HEX_MARK, _MORE_MARK = "~hex~", "~more~"
_UNSAFE_SEGMENT_PATTERN = rf"^\.{{0,2}}\z|\x00|^{_HEX_MARK}|^{_MORE_MARK}"
_MAX_NAME_BYTES = 240

# Each row is a whole file, so Spark's default Arrow batch size would send a worker hundreds of them at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def feed_from_path(path_expr: str) -> Column:
    """Extract the feed name from a data file's path. Return null for any other object."""
    feed_pattern = "|".join(feed.name for feed in FEEDS)
    return F.expr(
        rf"nullif(regexp_extract({path_expr}, r'(?s)^({feed_pattern})/.*\.csv\.gz\z'), '')"
    )


def _map_path_segments(path_expr: str, segment_expr: str) -> Column:
    return F.expr(
        f"array_join(transform(split({path_expr}, '/'), (part, i) -> {segment_expr}), '/')"
    )


def distribute_by_size(files_df: DataFrame, size_col: str, num_tasks: int) -> DataFrame:
    """Assign files to tasks round-robin, largest first, to balance the amount each task reads."""
    index = F.monotonically_increasing_id() % (1 << 33) + F.hash(F.spark_partition_id())
    sorted_df = files_df.sortWithinPartitions(F.desc(size_col), "path").withColumn(
        "_task", F.pmod(index, num_tasks).cast("int")
    )
    return sorted_df.repartitionById(num_tasks, "_task").drop("_task")


class Landing:
    """A landing folder. File listings have `path`, `feed`, `stored_name`, `stored_bytes` and `modified_at`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Landing:
        """Return an empty landing zone in shared scratch storage."""
        return cls(spark, scratch_path(spark, "landing"))

    @classmethod
    def unpacked(cls, objects_df: DataFrame) -> Landing:
        """Return a temporary landing zone populated from the given archived objects."""
        landing = cls.temporary(objects_df.sparkSession)
        landing.deliver(objects_df)
        return landing

    def deliver(self, objects_df: DataFrame) -> None:
        """Write the archived objects that are data files. Rows have `path`, `body` and optionally `modified_at`."""
        needs_encoding = (
            f"part RLIKE r'{_UNSAFE_SEGMENT_PATTERN}' OR octet_length(part) > {_MAX_NAME_BYTES}"
            " OR endswith(part, '.csv.gz') AND i < regexp_count(path, '/')"
        )
        hex_expr = f"regexp_replace(hex(part), '(.{{{_MAX_NAME_BYTES}}})(?=.)', '$1/{_MORE_MARK}')"
        files_df = objects_df.filter(feed_from_path("path").isNotNull()).select(
            _map_path_segments(
                "path", f"if({needs_encoding}, '{_HEX_MARK}' || {hex_expr}, part)"
            ).alias("stored_name"),
            F.expr(
                "modified_at"
                if "modified_at" in objects_df.columns
                else "date(NULL) AS modified_at"
            ),
            "body",
        )
        written_df = files_df.mapInArrow(
            partial(snapshot_csv.write_files, self.root.url), "stored_name string"
        )
        with preferring(objects_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
            written_df.write.format("noop").mode("append").save()

    def data_files(
        self, feed: Feed | None = None, snapshot_date: date | None = None
    ) -> DataFrame:
        """List data files, optionally for one feed or snapshot. The listing reruns whenever the result is evaluated."""
        partition_suffix = f"/dt={snapshot_date.isoformat()}" if snapshot_date else ""
        folders = [
            (source.name + partition_suffix, True, None, None)
            for source in ([feed] if feed else FEEDS)
        ]
        schema = snapshot_csv.FILE_LISTING_SCHEMA
        list_entries = partial(snapshot_csv.list_folders, self.root.url)
        decode_expr = (
            f"coalesce(string(unhex(substring(part, {len(_HEX_MARK) + 1}))), part)"
        )
        path = _map_path_segments(
            f"replace(stored_name, '/{_MORE_MARK}')",
            f"if(startswith(part, '{_HEX_MARK}'), {decode_expr}, part)",
        )
        return (
            create_local_df(self.spark, schema, folders)
            .mapInArrow(partial(list_entries, False), schema)
            .repartition(self.spark.sparkContext.defaultParallelism, "stored_name")
            .mapInArrow(partial(list_entries, True), schema)
            .filter("NOT is_folder")
            .select(path.alias("path"), "stored_name", "stored_bytes", "modified_at")
            .withColumn("feed", feed_from_path("path"))
            .filter("feed IS NOT NULL")
        )

    def inspect_all(self, header_only: bool = False) -> DataFrame:
        """Run `inspect` on every data file."""
        num_tasks = self.spark.sparkContext.defaultParallelism
        return self.inspect(
            distribute_by_size(self.data_files(), "stored_bytes", num_tasks),
            header_only,
        )

    def inspect(self, files_df: DataFrame, header_only: bool = False) -> DataFrame:
        """Validate files against their feed's schema, adding `header`, `records`, `problem` and `message`.

        A file is valid if its `problem` is null. Its columns may come in any order, and some may be
        missing. Otherwise `problem` is 'bad header', 'bad record' or, if the file cannot be
        decompressed or decoded, 'bad file'.
        """
        columns_by_feed = {feed.name: feed.columns for feed in FEEDS}
        return files_df.select("path", "feed", "stored_name").mapInArrow(
            partial(
                snapshot_csv.inspect_files, self.root.url, columns_by_feed, header_only
            ),
            f"path string, feed string, stored_name string, {snapshot_csv.VALIDATION_SCHEMA}",
        )

    def read(self, files_df: DataFrame, feed: Feed, loaded_at: datetime) -> DataFrame:
        """Read valid files into raw rows. Columns missing from a file are null."""
        records_df = files_df.select("path", "stored_name").mapInArrow(
            partial(snapshot_csv.read_files, self.root.url, feed.columns),
            f"{feed.payload_schema}, _source_file string, _file_row bigint",
        )
        return records_df.withColumn("_loaded_at", timestamp_ntz_literal(loaded_at))
