"""Shared fixtures: the Spark session, input datasets and temporary warehouses."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quayside.frames import literal_rows
from quayside.session import build_session
from quayside.sources.warehouse import Warehouse
from tests.compare import get_physical_plan
from tests.hostile import (
    build_stress_session,
    write_empty_tables,
    write_adversarial_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "scratch"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
    }
    session = build_session("quayside-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, sample_dir) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), like=sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), like=sample_dir)


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def hot_frame(spark):
    """Like ``frame``, but with a low hot-key threshold and automatic broadcast joins disabled."""
    return partial(literal_rows, build_stress_session(spark))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    for view in spark.sql("SHOW VIEWS").collect():
        spark.catalog.dropTempView(view.viewName)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans
