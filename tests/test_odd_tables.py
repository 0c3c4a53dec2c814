"""The same SQL comparisons on the small tables with NULLs, repeated rows and keys.

Skipped when the test data folder has no ``odd`` tables.
"""

from __future__ import annotations

import os

import pytest

from starloom import jobs
from starloom.reference_sql import reference_sql
from tests.compare import assert_same, duck
from tests.test_reference_sql import STATED


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", [*STATED, "build_star", "build_marts", "staging_cast_failures"])
def test_odd_tables_match_reference_sql(spark, odd, odd_con, name):
    assert_same(getattr(jobs, name)(spark, odd), odd_con, reference_sql(name))
