"""Test that each job with a reference SQL query returns exactly the same rows as that query."""

import importlib
import importlib.util
from itertools import product

import pytest

from codeweft.jobs import MODULES, discover_jobs
from tests.support import (
    assert_scalable,
    to_multiset,
    run_job,
    run_sql,
    running_ahead,
    watching_writes,
)


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for module in MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            jobs_with_sql = [
                job for job in discover_jobs(module) if job.upper() in constants
            ]
            statements |= {job: constants[job.upper()] for job in jobs_with_sql}
    return statements


SQL_STATEMENTS = _collect_sql_statements()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, awkward, tmp_path_factory):
    folders = {"sample": sample, "awkward": awkward}
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job_and_sql(tables: str, job: str) -> tuple:
        result_df = run_job(spark, job, folders[tables], output_root / tables / job)
        assert_scalable(result_df)
        return result_df.toArrow(), run_sql(folders[tables], SQL_STATEMENTS[job])

    with watching_writes(assert_scalable), running_ahead(
        request, run_job_and_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("tables", "job"), list(product(["sample", "awkward"], SQL_STATEMENTS))
)
def test_job_matches_reference_sql(outcomes, tables, job):
    result, expected = outcomes[tables, job].result()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
