import os
from pathlib import Path

import pytest

from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.habit_shop import generate_purchase_pattern_tables
from tests.support.jobs import planned_as_for_a_cluster
from tests.support.tables import append_input_files
from tillroll.session import build_session
from tillroll.sources.schemas import INPUT_SCHEMAS
from tillroll.sources.tables import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.crossJoin.enabled": "false",
        # A time zone with daylight saving exposes accidental conversions of shop-local timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    with planned_as_for_a_cluster(spark):
        yield


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def habit_shop(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("habit"), **generate_purchase_pattern_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )
