"""Fixtures for the external test corpus and for running tests with both broadcast and shuffle joins."""

import pytest

from tracegrid.operators import lookup


@pytest.fixture(scope="session")
def corpus_dir(datasets: dict[str, str]) -> str:
    return datasets["given"]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: once normally, and once with every table estimated as too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "estimated_bytes", lambda df: 2**60)
