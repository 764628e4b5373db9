from __future__ import annotations

import pytest


@pytest.fixture()
def scratch_uri(scratch) -> str:
    return f"file://{scratch}"
