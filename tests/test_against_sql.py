"""Every job that has a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root
from wxgrid.plans import jobs
from wxgrid.plans.reference_sql import ORACLES

SCALES = os.environ.get("WXGRID_TEST_SCALES", "sf0.001").split(",")


# Rounded outputs: a mean that lands within a rounding error of a half cent can round either
# way depending on summation order, which differs between engines; allow one unit in the last
# place there and nowhere else.
LAST_PLACE = {"finalize_columns": 0.01}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, scale):
    root = data_root(scale)
    expected = duckdb_result(root, ORACLES[name])
    assert_same_rows(getattr(jobs, name)(spark, root), expected, LAST_PLACE.get(name, 0.0))
