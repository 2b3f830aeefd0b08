"""Every query that has expected SQL returns exactly what DuckDB returns for it over the same files."""

import os

import pytest

from frames import SQL_DIR, assert_matches_sql
from pulseframe import jobs

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_sf001(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, name)
