import pytest

from lastleg.operators.groups import HEAVY_ROWS_SETTING
from lastleg.registry import get_all_jobs
from lastleg.session import build_session
from lastleg.sources.warehouse import Warehouse
from tests.hostile import generate_adversarial_tables
from tests.support import get_sample_data_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job by name on the given events and additional tables."""

    def run_job(name, events=(), **tables):
        data_dir = write_tables(tmp_path / name, delivery_events=events, **tables)
        return get_all_jobs()[name](spark, data_dir)

    return run_job


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def split_early(spark):
    """Lower the row threshold so that small test groups trigger skew handling."""
    with settings(spark, {HEAVY_ROWS_SETTING: 4}):
        yield


@pytest.fixture(params=["sample", "hostile"])
def any_data(request, hostile_data):
    return hostile_data if request.param == "hostile" else get_sample_data_dir("sf0.01")
