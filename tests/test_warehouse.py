from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from staylake.operators.frames import create_local_df
from staylake.sources.scratch import scratch_path
from staylake.sources.warehouse import Table, Warehouse
from tests.rows import row_multiset

UNPARTITIONED_TABLE = Table("test", "plain")
PARTITIONED_TABLE = Table("test", "parts", "part")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, "part int, k int, v bigint", values
    ).coalesce(1)


def test_staged_changes_become_visible_atomically_on_publish(spark, warehouse, rows):
    warehouse.store(UNPARTITIONED_TABLE, rows((1, 1, 1)))
    changes = [
        warehouse.stage_replace(UNPARTITIONED_TABLE, rows((2, 2, 2))),
        warehouse.stage_append(PARTITIONED_TABLE, rows((None, 3, 3))),
    ]
    reader = Warehouse(spark, warehouse.root.url)
    assert row_multiset(reader.read(UNPARTITIONED_TABLE)) == row_multiset([(1, 1, 1)])
    assert not reader.exists(PARTITIONED_TABLE)

    warehouse.publish(*changes, batch=("stream", 4))
    assert row_multiset(reader.read(UNPARTITIONED_TABLE)) == row_multiset([(2, 2, 2)])
    assert row_multiset(reader.read(PARTITIONED_TABLE)) == row_multiset([(None, 3, 3)])
    assert (reader.last_batch("stream"), reader.last_batch("other")) == (4, -1)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.store(
            UNPARTITIONED_TABLE,
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
        )
    assert row_multiset(warehouse.read(UNPARTITIONED_TABLE)) == row_multiset(
        [(0,), (1,)]
    )


def test_publish_rejects_stale_change_after_concurrent_write(warehouse, rows):
    warehouse.store(UNPARTITIONED_TABLE, rows((1, 1, 1)))
    stale_change = warehouse.stage_replace(UNPARTITIONED_TABLE, rows((2, 2, 2)))
    warehouse.store(UNPARTITIONED_TABLE, rows((3, 3, 3)))
    with pytest.raises(RuntimeError, match="another job"):
        warehouse.publish(stale_change)


def test_empty_overwrite_preserves_schema(warehouse, rows):
    with pytest.raises(LookupError):
        warehouse.read(PARTITIONED_TABLE)
    populated_df = warehouse.store(PARTITIONED_TABLE, rows((1, 1, 1)))
    empty_df = warehouse.store(PARTITIONED_TABLE, rows())
    assert empty_df.isEmpty() and empty_df.dtypes == populated_df.dtypes


def test_unused_folders_lists_replaced_and_unpublished_folders(warehouse, rows):
    warehouse.store(UNPARTITIONED_TABLE, rows((1, 1, 1)))
    warehouse.store(PARTITIONED_TABLE, rows((1, 1, 1), (2, 1, 1), (None, 1, 1)))
    overwrite = warehouse.stage_replace(
        PARTITIONED_TABLE, rows((2, 2, 2)), lambda partition: partition != "1"
    )
    warehouse.publish(overwrite)
    [unpublished_folder] = warehouse.stage_append(
        UNPARTITIONED_TABLE, rows((3, 3, 3))
    ).added
    expected_folders = [
        *(f"parts/{folder}" for folder in overwrite.dropped),
        f"plain/{unpublished_folder}",
    ]
    assert len(expected_folders) == 3
    assert warehouse.unused_folders() == [
        f"{warehouse.root.url}/test/{folder}" for folder in expected_folders
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark, settings, tmp_path):
    yarn_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=yarn_context), "rows")

    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert scratch_path(spark, "rows").startswith(f"file:{tmp_path}/")


def test_store_supports_column_names_that_need_quoting(spark, warehouse):
    column_names = ["a.b", "two words", "back`tick"]
    stored_df = warehouse.store(
        Table("marts", "odd"), spark.sql("SELECT 1, 2, 3").toDF(*column_names)
    )
    assert stored_df.columns == column_names and row_multiset(
        stored_df.collect()
    ) == row_multiset([(1, 2, 3)])
