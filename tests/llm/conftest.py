"""Fixtures for the text operators."""

import pytest

from holdgraph.plans import lookups


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with shuffle joins for lookup tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
