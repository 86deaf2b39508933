import os
from pathlib import Path

import pytest

from fadeline.neighbours import join
from fadeline.operators.reshape import create_small_df
from fadeline.session import build_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def lab(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample with all edge-case rows added."""
    folder = tmp_path_factory.mktemp("lab")
    odd_rows.write_edge_case_dataset(samples / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)
