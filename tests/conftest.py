import os
from pathlib import Path

import pytest

from kithscope.session import create_local_session
from tests.odd_data import make_edge_case_tables
from tests.support import write_dataset


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset that is empty except for the initial centres that K-means requires."""
    centres = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in ("start_centres", "centre_lines")
    }
    return write_dataset(tmp_path_factory.mktemp("empty"), **centres)
