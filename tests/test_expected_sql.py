"""Each job against its expected-result SQL run in DuckDB over the same tables."""

import pytest

from headway.plans import  frequency, service, timetable
from headway.testing import compare, duckdb_connection


@pytest.fixture(scope="module")
def small_db(small_dir):
    return duckdb_connection(small_dir)


@pytest.fixture(scope="module")
def odd_db(odd_dir):
    return duckdb_connection(odd_dir)


def test_route_lookup_with_existing_short_name(spark, odd_dir, odd_db):
    got = frequency.route_lookup(spark, odd_dir, short_name="16A")
    ok, msg = compare(got, odd_db, frequency.ROUTE_LOOKUP_SQL.replace("'16'", "'16A'"))
    assert ok, msg
    assert got.count() > 0
