"""Tests that every job handles empty input tables."""

import pytest

from doorstep.jobs import all_jobs
from doorstep.schemas import TABLES
from tests.support import append_rows, run_jobs_for

# These reports emit a fixed set of rows, zero-filled when the input is empty.
FIXED_ROW_COUNTS = {
    "balanced_price_bands": 48,
    "field_fill_rates": 28,
    "min_price_sweep": 25,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = append_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, [])
    )
    return run_jobs_for(test_empty_tables, request, spark, empty_dir)


@pytest.mark.parametrize("name", all_jobs())
def test_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
