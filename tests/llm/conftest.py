"""Fixtures for the text operators."""

from collections.abc import Iterator

import pytest

from tests.support import assert_scalable, before_each_write


@pytest.fixture
def native() -> Iterator[None]:
    """Fail the test if any write requires Python execution, a join without a key, or a single task for a whole table."""
    with before_each_write(assert_scalable):
        yield
