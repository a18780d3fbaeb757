import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from shelfcast.definitions import load_sql_definition
from shelfcast.plans.forecasting.end_to_end import run_stages
from shelfcast.session import build_session
from tests.comparing import run_duckdb_sql
from tests.made_up import make_edge_case_tables, write_tables
from tests.session_settings import LARGE_DATA_CONF, configured

# Thousands of tiny jobs cause heavy codegen, and Hadoop spawns a process for every local file.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-Djdk.lang.Process.launchMechanism=vfork",
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stages_dir(spark, medium_dir, tmp_path_factory):
    """Return a directory with the clean and feature stage outputs for the medium dataset."""
    output_dir = str(tmp_path_factory.mktemp("stages"))
    run_stages(spark, medium_dir, output_dir, last_stage="features")
    return output_dir


@pytest.fixture(scope="session")
def features(medium_dir):
    """Return the expected labelled rows of the feature stage, in order, computed with DuckDB."""
    table = run_duckdb_sql(load_sql_definition("feature_table"), medium_dir).sort_by(
        "row_pos"
    )
    return table.to_pandas().dropna(subset="item_cnt_day")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield
