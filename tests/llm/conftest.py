"""Fixtures for the training-data tests."""

import pytest

from tallyhouse.llm import bundles


@pytest.fixture
def count_tiles(monkeypatch) -> list[int]:
    """Record the number of candidate tiles passed to each `bundles.verify` call during the test."""
    tile_counts, original_verify = [], bundles.verify

    def verify_spy(candidates, compare):
        tile_counts.append(candidates.count())
        return original_verify(candidates, compare)

    monkeypatch.setattr(bundles, "verify", verify_spy)
    return tile_counts
