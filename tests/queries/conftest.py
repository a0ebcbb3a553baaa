"""Fixtures providing additional input directories for the query tests."""

import pytest

from tests.helpers import write_tables


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)
