"""Each job with a reference statement returns exactly the reference's rows."""

import pytest

from pubgraph.plans import jobs
from pubgraph.plans.sql import available, reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = available()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)
