"""Tests for the library. All passenger records and texts are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
