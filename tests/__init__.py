"""Tests for the chatterlake library."""

import pytest

pytest.register_assert_rewrite("tests.support")
