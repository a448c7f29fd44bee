"""Every job with reference SQL returns exactly what the SQL returns.

Run on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

import pytest

from carepipe.catalog import JOBS
from oracle import compare

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, sf001, name):
    run, sql = JOBS[name]
    compare(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    run, sql = JOBS[name]
    compare(run(spark, odd), odd, sql)
