"""Fixtures for the training-data operator tests."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, since these operators run many small stages."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")
