"""Fault injection for simulating a job failure just before a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from claimrisk.sources.files import Location


@contextmanager
def stopped_before_commit(output: str) -> Iterator[None]:
    """Fail the block just before it commits a version of any output whose path contains ``output``."""
    original_create = Location.create

    def create_or_fail(location: Location, content: bytes = b"") -> None:
        if output in location.uri and location.uri.endswith("_COMMITTED"):
            raise RuntimeError("stopped for the test")
        original_create(location, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Location, "create", create_or_fail)
        yield
