"""Library tests. Set the TEST_DATA_DIR environment variable to the folder containing the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
