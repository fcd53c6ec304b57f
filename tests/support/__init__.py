"""Test data builders and slow but simple reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.graphs")
