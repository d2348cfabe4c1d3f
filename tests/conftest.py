"""Shared fixtures for the Spark session and table directories."""

import pytest

from tests.awkward import build_edge_case_tables
from tests.support import get_sample_tables_dir, start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
