"""Every job with reference SQL returns the rows DuckDB computes from the same intake."""

import os

import pytest

from currant import jobs
from currant.plans import reference_sql
from currant.streaming import jobs as stream_jobs
from currant.sources.intake import INTAKE_TABLES
from tests.rows import duckdb_rows, spark_rows

def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


# Jobs that build the unit dimension, which refuses units listed under two titles.
NEED_ONE_TITLE_PER_UNIT = {"build_units", "mart_unit_wp_status"}

NAMES = sorted(n.lower() for n in dir(reference_sql) if n.isupper() and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder_name):
    if folder_name == "odd" and name in NEED_ONE_TITLE_PER_UNIT:
        pytest.skip("the odd folder lists units under two titles; see test_units_with_two_titles_fail")
    folder = os.path.join(data_dir, folder_name)
    df = job(name)(spark, folder)
    names, expected = duckdb_rows(getattr(reference_sql, name.upper()), folder, INTAKE_TABLES)
    assert df.columns == names
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


def test_units_with_two_titles_fail(spark, odd):
    from currant.operators.merge import JobFailed
    with pytest.raises(JobFailed, match="units with several titles: id 201, 218"):
        jobs.build_units(spark, odd)
