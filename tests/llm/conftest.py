from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tiny_dir(sample_dir) -> str:
    """Directory of realistic tables, small enough for the slowest brute-force checks."""
    return str(Path(sample_dir).with_name("sf0.001"))
