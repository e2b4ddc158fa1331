import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_catalog
from waxledger.session import create_session_builder

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    """Provide a shared SparkSession, deliberately not in UTC to verify that no result depends on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        create_session_builder("waxledger-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def side_by_side(request):
    """Call a function with the test parameters named in its signature and return the current case's result.

    Small Spark jobs are mostly idle, so the first case runs the calls for all selected cases in a thread pool.
    """

    def run_concurrently(func):
        arg_names = inspect.signature(func).parameters

        def group_key(item):
            return item.function, {
                name: value
                for name, value in item.callspec.params.items()
                if name not in arg_names
            }

        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if hasattr(item, "callspec") and group_key(item) == group_key(
                        request.node
                    ):
                        item.stash[_OUTCOME] = pool.submit(
                            func, *(item.callspec.params[name] for name in arg_names)
                        )
        return request.node.stash[_OUTCOME].result()

    return run_concurrently


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_catalog(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty catalogs."""
    return request.getfixturevalue(f"{request.param}_dir")
