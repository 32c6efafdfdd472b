"""Each query with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from nftlake.plans import analytics, daily_ingestion, jobs
from nftlake.plans.reference_sql import statements
from nftlake.streaming import ingest as ingest_streams
from nftlake.streaming import market as market_streams
from tests.compare import duck, same_rows

MODULES = [daily_ingestion, jobs, analytics, market_streams, ingest_streams]


def query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


SQL = statements()


def test_every_statement_has_a_query():
    for name in SQL:
        assert callable(query(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = query(name)(spark, tables).collect()
    want = duck(tables).sql(SQL[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"
