"""Every job equals its reference SQL statement run by DuckDB on the same tables."""

import pytest

from regionlens.plans import jobs
from regionlens.plans.reference_sql import reference_names, reference_sql
from tests.compare import duck, same_rows

# Jobs left out of the comparison.
STREAMED: set[str] = set()


def _check(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    cursor = duck(folder).execute(reference_sql(name))
    expected = cursor.fetchall()
    assert result.columns == [d[0] for d in cursor.description]
    problem = same_rows(result.collect(), expected)
    assert problem is None, problem


NAMES = [n for n in reference_names() if n not in STREAMED]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_tables, name):
    _check(spark, odd_tables, name)
