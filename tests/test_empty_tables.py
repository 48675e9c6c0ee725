import pytest

from codeweft.jobs import JOBS
from tests.support import (
    assert_scalable,
    run_job,
    running_ahead,
    watching_writes,
    write_tables,
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("empty"))
    output_dir = tmp_path_factory.mktemp("outputs")

    def run(job: str) -> list:
        return run_job(spark, job, input_dir, output_dir / job).collect()

    with watching_writes(assert_scalable), running_ahead(request, run) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_input(results, job):
    assert results[(job,)].result() == []
