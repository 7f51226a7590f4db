"""Every job that has an SQL statement of its result must equal that
statement evaluated by DuckDB over the same tables."""

import pytest

from quarry.operators import sql as library_sql
from quarry.plans import device_jobs, salary_jobs, stream_jobs, tag_jobs, visit_jobs
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

MODULES = [visit_jobs, salary_jobs, tag_jobs, device_jobs, stream_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", library_sql.available())
def test_job_equals_sql(spark, scale, name):
    folder = data_dir(scale)
    df = job(name)(spark, folder)
    cols, expected = duckdb_rows(folder, library_sql.statement(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, tol=1e-6)
