"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def snapshot(data_root) -> str:
    return str(data_root / "sf0.01")
