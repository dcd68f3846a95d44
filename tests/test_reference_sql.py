"""Each query that has a reference statement returns exactly what DuckDB computes from it.

Tables are registered in DuckDB as views over the same Parquet files, and both results are
compared as multisets of rows with exact decimals.
"""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from merchflow.duckdb_sql import reference_sql
from merchflow.plans import jobs

STATEMENTS = reference_sql()


def _norm(value):
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, float):
        return decimal.Decimal(repr(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    result = getattr(jobs, name)(spark, folder)
    expected = con.execute(STATEMENTS[name]).fetchall()
    assert len(result.columns) == len(con.execute(STATEMENTS[name]).description)
    got = _rows(result.collect())
    assert len(got) == len(expected)
    assert got == _rows(expected)
