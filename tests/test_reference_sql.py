"""Each job with a reference SQL statement returns exactly what the SQL returns."""

import pytest

from vintagelab import jobs
from vintagelab.plans.reference_sql import names, reference_sql

from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, sf001, name):
    expected = duck(sf001, reference_sql(name))
    got = getattr(jobs, name)(spark, sf001)
    assert_same(got, expected)


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duck(odd, reference_sql(name))
    got = getattr(jobs, name)(spark, odd)
    assert_same(got, expected)
