import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from punchloom.plans.jobs import attendance_days
from punchloom.session import get_session
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize
from tests import worked_example
from tests.odd_rows import generate_edge_case_rows
from tests.support import write_tables

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run the cases of a test marked ``together`` concurrently and report them individually.

    On small tables, runtime is dominated by single-threaded query planning. All cases reuse the
    first case's fixtures, so these must not be function-scoped.
    """
    if not pyfuncitem.get_closest_marker("together"):
        return None
    test_func = pyfuncitem.function
    if _OUTCOME not in pyfuncitem.stash:
        shared_kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME] = pool.submit(
                        test_func, **shared_kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def base_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create the base temp directory up front to avoid a race between concurrent test cases."""
    return tmp_path_factory.getbasetemp()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST so that any dependence on the session time zone fails a test.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.ROWS)


@pytest.fixture(scope="session")
def example(spark: SparkSession, example_dir: str) -> Tables:
    """Load the input tables for the hand-computed example."""
    return Tables.from_parquet(spark, example_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to sample tables with enough employees to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_days(spark: SparkSession, sample_dir: str) -> DataFrame:
    return materialize(attendance_days(spark, sample_dir))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables containing only edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def odd_days(spark: SparkSession, odd_dir: str) -> DataFrame:
    return materialize(attendance_days(spark, odd_dir))
