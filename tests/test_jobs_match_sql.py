"""Every job that SQL can state gives the same rows as DuckDB, on realistic tables and on awkward ones."""

import pytest

from tests.comparing import assert_results_equal, run_sql
from tests.statements import JOBS, STATEMENTS


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(spark, folders, side_by_side):
    return side_by_side(
        test_job_matches_its_sql,
        lambda name, data: JOBS[name](spark, folders[data]).toArrow(),
    )


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, data) for name in STATEMENTS for data in ("sample", "awkward")],
)
def test_job_matches_its_sql(results, folders, name, data):
    assert_results_equal(
        results[name, data].result(), run_sql(folders[data], STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_awkward_tables_give_every_job_something_to_find(awkward_dir, name):
    assert run_sql(awkward_dir, STATEMENTS[name]).num_rows > 0
