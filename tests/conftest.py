import os
from pathlib import Path

import pytest

from smeltery.plans.warehouse.layers import Warehouse
from smeltery.runtime.paths import unique_name
from tests import awkward
from tests.sessions import (
    LARGE_INPUT_SETTINGS,
    create_local_session,
    create_isolated_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session configured so that small test data triggers the large-input code paths."""
    return create_isolated_session(spark, LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["spark", "as_if_large"])
def any_size(request):
    """Parametrize a test over the small-input and large-input code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.TABLES, [])
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), unique_name("test") + "_")
