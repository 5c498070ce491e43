"""Every job with reference SQL returns exactly the rows of that SQL (DuckDB over the raw tables)."""

import pytest

from fleetlens.plans.oracles import oracle_queries

from helpers import duck, job, same_rows

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_small(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, data_dir, name):
    con = duck(data_dir)
    cur = con.execute(oracle_queries()[name])
    expected = cur.fetchall()
    cols = [d[0] for d in cur.description]
    df = job(name)(spark, data_dir)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert same_rows(got, expected)
