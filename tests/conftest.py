"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from portal_uptake.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    build_session,
    temporary_settings,
)
from tests import made_up
from tests.support import sql_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Each conftest that imports this fixture reruns it on the same session, so the config must be identical every time.
    base_dir = tmp_path_factory.getbasetemp()
    session = build_session(
        # Allow one retry per task, since tasks can also fail on a cluster.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            # The JVM's optimising compiler is not worth its overhead on small test tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so a few hundred rows exercise the code paths meant for billions."""
    overrides = {
        ROWS_PER_TASK: "7",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def task_limit(spark, as_if_huge):
    """Set and yield a rows-per-task limit that a few thousand rows far exceed at the session's partition count."""
    with temporary_settings(
        spark, {ROWS_PER_TASK: "200", "spark.sql.shuffle.partitions": "2"}
    ):
        yield 200


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture
def master_rows(data_dir):
    """Return the patient master rows for ``data_dir`` from the reference SQL, for brute-force checks."""
    return sql_rows("patient_master", data_dir)
