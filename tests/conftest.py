from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from staylake.session import build_session
from staylake.sources.landing import Landing
from staylake.sources.warehouse import Warehouse
from tests.odd_data import write_edge_case_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staylake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample, extended with edge-case rows and files."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(samples / "sf0.001", folder, seed=7)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing area"))


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a crash just "before" or just "after" a job's first publish that adds data."""

    @contextmanager
    def inject_crash(warehouse: Warehouse, crash_point: str):
        original_publish = warehouse.publish

        def publish_and_crash(*changes, **kwargs):
            has_rows = any(change.added for change in changes)
            if crash_point == "after" or not has_rows:
                original_publish(*changes, **kwargs)
            if has_rows:
                raise OSError("planted crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planted crash"
        ):
            patch.setattr(warehouse, "publish", publish_and_crash)
            yield

    return inject_crash
