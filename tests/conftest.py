"""Session fixtures: one local Spark session."""

from __future__ import annotations

import pytest

from support import local_spark


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    yield session
    session.stop()
