import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from strata import Store, build_session
from strata.session import CHECKPOINT_SETTING
from tests.query_cases import make_exports, run_case

# Query planning and compilation dominate the runtime on small inputs. The time zone is deliberately
# not UTC, since results must not depend on it.
SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "America/Santiago",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        key: str(tmp_path_factory.mktemp("spark"))
        for key in ("spark.sql.warehouse.dir", CHECKPOINT_SETTING)
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the exported tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def exports(tmp_path_factory, data_root):
    return make_exports(tmp_path_factory, data_root)


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Provide a future for each selected test case that compares a query with its reference SQL.

    Small jobs leave most cores idle, so these run in the background alongside the other tests.
    """
    selected_tests = request.session.items if "TEST_DATA_DIR" in os.environ else []
    cases = [
        item.callspec.params
        for item in selected_tests
        if "exports" in item.fixturenames
    ]
    exports = request.getfixturevalue("exports") if cases else None
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["export"]): pool.submit(run_case, spark, exports, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store")).create()
