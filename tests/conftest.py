"""Session-wide fixtures for the library tests."""

from __future__ import annotations

import pytest
from support import make_session


@pytest.fixture(scope="session")
def spark():
    return make_session()
