"""Shared pytest fixtures, including the Spark session and test data directory."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from panelflow.session import RECOMMENDED_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Shanghai")
        # The tests run many short jobs, which don't benefit from the optimizing (C2) JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Yield a function that runs a task concurrently per selected test ``name``, as serial runs leave most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [
        test.callspec.params["name"]
        for test in selected_tests
        if hasattr(test, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda task: {name: pool.submit(task, name) for name in names}
        pool.shutdown(cancel_futures=True)
