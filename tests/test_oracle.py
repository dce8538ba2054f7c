"""Queries against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from matchlake import jobs
from matchlake.oracle import oracle_queries

SQL = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    columns, want = duck(base, SQL[name])
    got = getattr(jobs, name)(spark, base).select(*columns).collect()
    assert len(got) == len(want)
    assert rows_key(got) == rows_key(want)
