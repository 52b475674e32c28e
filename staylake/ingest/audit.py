"""Audit reports on landing zone files, load history and load quality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import CALENDAR, FEEDS, LISTINGS, ROOM_TYPES, Feed
from staylake.functions.dates import timestamp_ntz_literal
from staylake.functions.parsing import snapshot_date_from_path, extract_snapshot_dates
from staylake.ingest.ledger import FAILED, LOADED
from staylake.operators.frames import evaluate_once, union_with_tag
from staylake.operators.joins import null_safe_join
from staylake.operators.ranking import with_position
from staylake.sources.landing import feed_from_path
from staylake.sources.raw_tables import filter_by_snapshot_path
from staylake.sources.scratch import materialize

HISTORY_DAYS = 14


def landing_inventory(objects: DataFrame, load_log: DataFrame) -> DataFrame:
    """List each archived object with its load attempts and state: ignored, loaded, failed or new."""
    attempts = load_log.groupBy(F.col("file_name").alias("path")).agg(
        F.count("*").alias("attempts"),
        F.max("last_load_time").alias("last_attempt_at"),
        F.bool_or(F.col("status") == LOADED).alias("was_loaded"),
        F.bool_or(F.col("status") == FAILED).alias("has_failed"),
    )
    file_metadata = objects.select(
        "path",
        feed_from_path("path").alias("feed"),
        snapshot_date_from_path("path").alias("snapshot_date"),
        F.octet_length("body").cast("bigint").alias("text_bytes"),
        "modified_at",
    )
    return file_metadata.join(attempts, "path", "left").selectExpr(
        *file_metadata.columns,
        "coalesce(attempts, 0) AS attempts",
        "last_attempt_at",
        """CASE WHEN feed IS NULL THEN 'ignored'
                WHEN was_loaded THEN 'loaded'
                WHEN has_failed THEN 'failed'
                ELSE 'new' END AS state""",
    )


def file_validation_status(validation_results: DataFrame) -> DataFrame:
    """Report whether each file passed validation. `record_count` is null for invalid files."""
    return validation_results.selectExpr(
        "path",
        "feed",
        "problem IS NULL AS is_sound",
        "problem",
        "if(problem IS NULL, records, NULL) AS record_count",
    )


def header_drift(validation_results: DataFrame) -> DataFrame:
    """Report schema drift between each file header and its feed's raw table.

    `misplaced_count` is the number of columns that a positional load would misalign.
    """
    expected_columns = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.expr(f"array{feed.columns}"))
            for feed in FEEDS
        )
    )
    return (
        validation_results.filter("header IS NOT NULL")
        .withColumnRenamed("header", "names")
        .groupBy(
            "feed",
            snapshot_date_from_path("path").alias("snapshot_date"),
            F.array_join("names", ",").alias("header"),
        )
        .agg(F.count("*").alias("file_count"), F.min("names").alias("names"))
        .withColumn("expected", expected_columns)
        .selectExpr(
            "feed",
            "snapshot_date",
            "header",
            "file_count",
            "size(names) AS column_count",
            "array_join(array_except(expected, names), ',') AS missing_columns",
            "array_join(filter(names, n -> NOT array_contains(expected, n)), ',') AS unknown_columns",
            "size(filter(names, (n, i) -> array_position(expected, n) NOT IN (0, i + 1)))"
            " AS misplaced_count",
        )
    )


def recent_loads(
    load_log: DataFrame, clock: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return raw table load attempts in the `days` up to `clock`. This is a plain filter, suitable for a view."""
    return load_log.drop("loader", "stored_name").filter(
        F.col("table_name").isin([feed.log_name for feed in FEEDS])
        & F.col("last_load_time").between(
            timestamp_ntz_literal(clock - timedelta(days)), timestamp_ntz_literal(clock)
        )
    )


def load_history(recent_attempts: DataFrame) -> DataFrame:
    """Rank the output of `recent_loads` from newest to oldest."""
    return with_position(
        recent_attempts, [F.desc("last_load_time"), F.desc("load_id")]
    ).drop("load_id")


def _count_rows_per_load(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("_source_file", "_loaded_at").agg(
        F.count("*").alias("row_count")
    )


def rows_per_file(
    raw_tables: Mapping[Feed, DataFrame], load_log: DataFrame
) -> DataFrame:
    """Reconcile each file's row and load counts in its raw table against the load log."""
    raw_counts = (
        union_with_tag(
            "table_name",
            {
                feed.log_name: _count_rows_per_load(df)
                for feed, df in raw_tables.items()
            },
        )
        .groupBy("table_name", F.col("_source_file").alias("file_name"))
        .agg(F.sum("row_count").alias("raw_rows"), F.count("*").alias("raw_loads"))
    )
    logged_counts = (
        load_log.filter(F.col("status") == LOADED)
        .groupBy("table_name", "file_name")
        .agg(
            F.count("*").alias("logged_loads"), F.sum("row_count").alias("logged_rows")
        )
    )
    status_sql = """CASE WHEN logged_loads = 0 THEN 'not logged'
                      WHEN raw_rows != logged_rows THEN 'count differs'
                      WHEN raw_loads > 1 THEN 'loaded again'
                      ELSE 'ok' END"""
    joined_counts = raw_counts.join(
        logged_counts, ["table_name", "file_name"], "full"
    ).fillna(0)
    return joined_counts.withColumn("verdict", F.expr(status_sql))


def late_snapshot_loads(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return loads that arrived after a newer snapshot of the same feed. Incremental builds miss these."""
    loads = materialize(
        union_with_tag(
            "feed",
            {feed.name: _count_rows_per_load(df) for feed, df in raw_tables.items()},
        ).withColumn("snapshot_date", snapshot_date_from_path("_source_file"))
    )
    # The latest snapshot date can change only at a snapshot's first load, so compute the running maximum
    # over one row per snapshot instead of all loads. The result is small enough to broadcast.
    arrival_window = Window.partitionBy("feed").orderBy("since")
    watermark_intervals = (
        loads.groupBy("feed", "snapshot_date")
        .agg(F.min("_loaded_at").alias("since"))
        .select(
            "feed",
            "since",
            F.lead("since").over(arrival_window).alias("until"),
            F.max("snapshot_date").over(arrival_window).alias("newest_before"),
        )
    )
    in_interval = F.expr(
        "_loaded_at > since AND (_loaded_at <= until OR until IS NULL)"
    )
    return (
        null_safe_join(
            loads, F.broadcast(watermark_intervals), ["feed"], condition=in_interval
        )
        .filter("snapshot_date < newest_before")
        .selectExpr(
            "feed",
            "_source_file",
            "_loaded_at",
            "snapshot_date",
            "newest_before",
            "row_count",
            "datediff(cast(_loaded_at AS date), snapshot_date) AS days_late",
        )
    )


def shifted_files(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return loaded files in which most rows appear to have misaligned columns."""
    shift_conditions = {
        LISTINGS: ~F.col("room_type").isin(*ROOM_TYPES),
        CALENDAR: F.expr(
            "price IS NOT NULL AND minimum_nights IS NULL AND maximum_nights IS NULL"
        ),
    }
    counts = {
        feed.name: raw_tables[feed]
        .groupBy("_source_file")
        .agg(
            snapshot_date_from_path("_source_file").alias("snapshot_date"),
            F.count("*").alias("total_rows"),
            F.count_if(condition).alias("suspect_rows"),
        )
        for feed, condition in shift_conditions.items()
    }
    return union_with_tag("feed", counts).filter("2 * suspect_rows > total_rows")


def snapshots_to_reload(
    shifted_df: DataFrame,
    validation_results: DataFrame,
    raw_tables: Mapping[Feed, DataFrame],
) -> DataFrame:
    """List snapshots with `shifted_files` and whether each can be safely reloaded from the landing zone.

    A reload deletes every row whose path references the snapshot, but reads only the snapshot's own folder,
    and is rejected if any file there is invalid. It would lose rows from `missing_files`, which were loaded
    but are not in that folder, and from `short_files`, which are now truncated before their last loaded record.
    """
    loaded_files = {
        feed.name: df.groupBy(F.col("_source_file").alias("path")).agg(
            F.max("_file_row").alias("last_record")
        )
        for feed, df in raw_tables.items()
    }
    count_conditions = {
        "sound_files": "is_read AND problem IS NULL",
        "broken_files": "is_read AND problem IS NOT NULL",
        "missing_files": "NOT is_read AND last_record IS NOT NULL",
        "short_files": "is_read AND problem IS NULL AND records < last_record",
    }
    file_counts = (
        union_with_tag("feed", loaded_files)
        .join(validation_results, ["feed", "path"], "full")
        .withColumn("tag", F.explode(F.array_distinct(extract_snapshot_dates("path"))))
        .withColumn(
            "is_read",
            F.expr(
                "records IS NOT NULL AND startswith(path, feed || '/dt=' || tag || '/')"
            ),
        )
        .groupBy("feed", F.expr("try_cast(tag AS date) AS snapshot_date"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        shifted_df.groupBy("feed", "snapshot_date")
        .agg(F.count("*").alias("shifted_files"))
        .join(file_counts, ["feed", "snapshot_date"], "left")
        .fillna(0)
        .withColumn(
            "can_reload",
            F.expr(
                "sound_files > 0 AND broken_files + missing_files + short_files = 0"
            ),
        )
    )


def _file_volumes(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct records per file. Record numbers are shuffled as bitmasks, 64 per row."""
    return (
        raw_df.groupBy("_source_file", F.shiftright("_file_row", 6))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_count(bit_or(shiftleft(1L, int(_file_row & 63)))) AS records"),
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
        .groupBy("_source_file")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("records").alias("records"),
            (F.min("first_load") < F.max("last_load")).alias("is_reloaded"),
        )
    )


def snapshot_volumes(
    raw_tables: Mapping[Feed, DataFrame], tolerance: float = 0.2
) -> DataFrame:
    """Count files and rows per feed and snapshot, flagging possible partial or duplicate loads in `reasons`.

    `record_count` is deduplicated across loads, so a duplicate load cannot mask a missing file;
    `growth` compares it with the previous snapshot. `expected_files` is the maximum file count of the
    previous three snapshots. The first snapshot uses the file count of the second.
    """
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    prev_count = F.lag("record_count").over(feed_window)
    expected_files = F.coalesce(
        F.max("file_count").over(feed_window.rowsBetween(-3, -1)),
        F.lead("file_count").over(feed_window),
        "file_count",
    )
    checks = {
        "files loaded twice": "reloaded_files > 0",
        "files missing": "file_count < expected_files",
        "records fell": f"growth < -{tolerance}",
        "records rose": f"growth > {tolerance}",
    }
    return (
        union_with_tag(
            "feed", {feed.name: _file_volumes(df) for feed, df in raw_tables.items()}
        )
        .groupBy("feed", snapshot_date_from_path("_source_file").alias("snapshot_date"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if("is_reloaded").alias("reloaded_files"),
            F.sum("rows").alias("row_count"),
            F.sum("records").alias("record_count"),
        )
        # Block predicate pushdown, which would move the filter to the scan and parse every row's path.
        .transform(evaluate_once, "snapshot_date")
        .filter("snapshot_date IS NOT NULL")
        .select(
            "feed",
            "snapshot_date",
            "file_count",
            "reloaded_files",
            "row_count",
            "record_count",
        )
        .withColumns(
            {
                "expected_files": expected_files,
                "growth": (F.col("record_count") - prev_count) / prev_count,
            }
        )
        .withColumn(
            "reasons",
            F.concat_ws(
                ", ",
                *(
                    F.when(F.expr(condition), reason)
                    for reason, condition in checks.items()
                ),
            ),
        )
        .withColumn("is_unusual", F.col("reasons") != "")
    )


def value_counts(raw_df: DataFrame, column: str, snapshot: date) -> DataFrame:
    """Count occurrences of each value of a raw column in one snapshot."""
    return (
        filter_by_snapshot_path(raw_df, snapshot)
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def value_distribution(raw_df: DataFrame, column: str, snapshot: date) -> DataFrame:
    """Return `value_counts` ranked by descending frequency."""
    order_by = [F.desc("n_records"), F.asc_nulls_last(column)]
    return with_position(value_counts(raw_df, column, snapshot), order_by)


def fill_counts(raw_df: DataFrame, column_aliases: Mapping[str, str]) -> DataFrame:
    """Count total rows and non-null values per snapshot. `column_aliases` maps columns to output names."""
    count_aliases = {"*": "total_rows", **column_aliases}
    # Pre-aggregate by file so that each path is parsed once instead of once per row.
    return (
        raw_df.groupBy("_source_file")
        .agg(*(F.count(column).alias(name) for column, name in count_aliases.items()))
        .groupBy(snapshot_date_from_path("_source_file").alias("snapshot_date"))
        .agg(*(F.sum(name).alias(name) for name in count_aliases.values()))
    )


def calendar_fill_counts(raw_calendar: DataFrame) -> DataFrame:
    """Return `fill_counts` for the two columns that values shift between in a misaligned calendar file."""
    return fill_counts(
        raw_calendar, {"minimum_nights": "min_nights_filled", "price": "price_filled"}
    )
