from __future__ import annotations

import os
from pathlib import Path

import pytest

from tastegrid.plans.limits import BLOCK_VECTORS, BROADCAST_BYTES, TASK_ROWS
from tastegrid.session import build_session
from tests import made_up
from tests.support import Tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny jobs, so compilation and memory allocation dominate the runtime.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Limits low enough that a few hundred rows trigger the query plans designed for billions of rows.
LOW_LIMITS_CONF = {
    BROADCAST_BYTES: 0,
    TASK_ROWS: 40,
    BLOCK_VECTORS: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for key, value in LOW_LIMITS_CONF.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Return the standard sample tables. Set ``TEST_SCALE`` to use a subfolder other than ``sf0.01``."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def lonely(tmp_path_factory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("lonely"), made_up.make_single_row_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"), {})
