"""Tests for table writes and file compaction."""

from __future__ import annotations

from staylake.feeds import CALENDAR
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from tests.rows import JAN, row_multiset, raw, make_raw_row


def test_large_raw_file_is_splittable_across_tasks(spark, warehouse, settings):
    df = spark.range(2_000_000, numPartitions=1).crossJoin(
        raw(spark, CALENDAR, [make_raw_row(JAN)]).hint("broadcast")
    )
    import_raw_tables(
        warehouse, {CALENDAR: df.withColumn("_file_row", df.id).drop("id")}
    )
    settings({"spark.sql.files.maxPartitionBytes": "128k"})
    counts_df = (
        warehouse.read(RAW_TABLES[CALENDAR])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert row_multiset(counts_df, "count") == {(1_000_000,): 2}
