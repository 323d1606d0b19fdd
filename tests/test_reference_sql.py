"""Each batch query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from textlake.plans import queries
from textlake.plans.reference_sql import BY_QUERY
from textlake.sources.tables import SCHEMAS


def _normalise(value):
    if isinstance(value, list):
        return tuple(value)
    return value


def _bag(rows) -> Counter:
    return Counter(tuple(_normalise(v) for v in row) for row in rows)


def _duckdb(root: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, root)
    got = _bag(df.collect())
    want = _bag(_duckdb(root, BY_QUERY[name]))
    if name == "index_requests":
        import json

        got = Counter((d, p, json.dumps(json.loads(j))) for (d, p, j), c in got.items() for _ in range(c))
        want = Counter((d, p, json.dumps(json.loads(j))) for (d, p, j), c in want.items() for _ in range(c))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
