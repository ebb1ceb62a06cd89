import os
from pathlib import Path

import pytest

from samplekin.operators.neighbors import BROADCAST_SETTING
from samplekin.schemas import TABLES
from samplekin.session import build_session
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace
from tests import awkward
from tests.support import configured, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_fixed_tables(output_dir, tiny_dir)
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    awkward.write_fixed_tables(output_dir, tiny_dir)
    for name in TABLES:
        if not (output_dir / f"{name}.parquet").exists():
            write_table(output_dir, name, [])
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, awkward_dir, tmp_path) -> Workspace:
    return Workspace(Tables(spark, awkward_dir), str(tmp_path / "workspace"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable size-based broadcasting so queries are planned as they would be for large tables."""
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: "0"}
    ):
        yield
