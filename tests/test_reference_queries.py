"""Every job with a reference SQL query gives the same rows as DuckDB on the same exports."""

import pytest

from comptoir import jobs
from comptoir.plans import reference_sql
from tests.helpers import assert_same, duck

NAMES = sorted(reference_sql.by_query())


@pytest.fixture(scope="module")
def con_small(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, con_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same(df, con_small, reference_sql.by_query()[name], name)
