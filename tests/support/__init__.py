"""Test data builders and pure Python reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite(
    "tests.support.compare", "tests.support.layouts", "tests.support.quality"
)
