"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS, Store, build_session
from tests import hostile
from tests.helpers import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in an unusual time zone to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return hostile.write_dataset(
        tmp_path_factory.mktemp("hostile"), hostile.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return hostile.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "tables"), str(tmp_path / "logs"))


@pytest.fixture
def stocked(spark, store) -> Store:
    """Return a store seeded with one synthetic department, job and hire, each with ID 1."""
    with store.load() as load:
        load.append(DEPARTMENTS, make_df(spark, DEPARTMENTS, [(1, "Archives")]))
        load.append(JOBS, make_df(spark, JOBS, [(1, "Clerk")]))
        load.append(HIRES, make_df(spark, HIRES, [(1, "Ana Lind", "2021-01-05", 1, 1)]))
    return store
