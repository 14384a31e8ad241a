"""Shared Spark session and data fixtures. `TEST_DATA_DIR` points to the directory of sample experiments."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ionloom.session import build_session
from ionloom.staging import ROWS_PER_TASK
from tests.awkward_data import write_edge_case_copy

LOCAL_SPARK_CONF = {
    "spark.master": "local[4]",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(LOCAL_SPARK_CONF)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(sample_data, data_dir)
    return str(data_dir)


@pytest.fixture(params=["whole", "sliced"])
def any_task_size(request, spark) -> Iterator[None]:
    """Run a test twice: with groups that fit in one task, and with groups split into many slices."""
    with configured(spark, {ROWS_PER_TASK: 3} if request.param == "sliced" else {}):
        yield
