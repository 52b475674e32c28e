"""Tests for delivering archived files to the landing zone. File contents are synthetic."""

from __future__ import annotations

from pyspark.accumulators import AddingAccumulatorParam

from staylake.sources import snapshot_csv


def test_delivery_limits_arrow_batch_size(spark, landing, monkeypatch, settings):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({config_key: "64m"})
    spark.conf.unset(config_key)
    batch_sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    write_files = snapshot_csv.write_files

    def write_and_record_sizes(root, batches):
        for batch in batches:
            batch_sizes.add((batch.nbytes,))
            yield from write_files(root, [batch])

    monkeypatch.setattr(snapshot_csv, "write_files", write_and_record_sizes)
    ids_df = spark.range(40, numPartitions=1)
    landing.deliver(
        ids_df.selectExpr(
            "'reviews/' || id || '.csv.gz' AS path", "repeat('w', 500000) AS body"
        )
    )
    assert sum(batch_sizes.value) > 20_000_000 and max(batch_sizes.value) < 5_000_000
    assert (
        landing.data_files().count() == 40 and spark.conf.get(config_key, None) is None
    )
