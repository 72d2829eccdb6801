from __future__ import annotations

import os
from pathlib import Path

import pytest

from starmart import Warehouse, start_session
from starmart.session import temporary_settings
from tests.datasets import (
    NO_BROADCAST,
    Dataset,
    write_edge_case_tables,
    write_empty_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, since most tables on a cluster are too large for them."""
    with temporary_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root):
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory):
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty(data_root, tmp_path_factory):
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def dataset(request, spark):
    """Yield each test dataset with its Spark settings applied."""
    selected_dataset = request.getfixturevalue(request.param)
    with temporary_settings(spark, selected_dataset.settings):
        yield selected_dataset
