"""Every job with a reference SQL file returns the same rows as that SQL in DuckDB.

Runs on the small sample tables and on the copy with nulls, repeated rows
and repeated keys.
"""

import pytest

from fleetpulse.plans.catalog import JOBS, reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root_small, name):
    df = JOBS[name](spark, root_small)
    cols, want = duckdb_rows(root_small, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, root_odd, name):
    df = JOBS[name](spark, root_odd)
    _, want = duckdb_rows(root_odd, reference_sql(name))
    assert_same_rows(spark_rows(df), want, name)
