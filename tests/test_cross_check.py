"""Jobs against the cross-check SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from edgestat.queries import landed, traffic
from edgestat.queries.oracle import ORACLE_SQL
from tests.helpers import same_bag

TABLES = [
    "b2b_landed_facts", "ott_landed_facts", "b2b_kpi_state", "ott_kpi_state", "busi_domain", "busi_server",
    "b2b_log_records", "ott_log_records", "cpu_metric_records",
]
JOBS = {name: getattr(landed, name, None) or getattr(traffic, name) for name in ORACLE_SQL}


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, sf01, name):
    df = JOBS[name](spark, sf01)
    cols = df.columns
    got = [r.asDict() for r in df.collect()]
    cur = duck.execute(ORACLE_SQL[name])
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    assert len(got) == len(want)
    assert same_bag(got, want, cols) == []
