"""Proration edge cases (900 bytes, 2024-01-01 at +08:00) and laws."""

import random

import pytest
from pyspark.sql import functions as F

from edgestat.operators.prorate import prorate

T10 = 1704074400000  # 10:00 at +08:00
MIN = 60_000


def slices(spark, start_min, end_min, nbytes=900.0):
    df = spark.createDataFrame([(T10 + start_min * MIN, T10 + end_min * MIN, nbytes)], "s BIGINT, e BIGINT, filesize DOUBLE")
    out = prorate(df, "s", "e", ["filesize"]).orderBy("timestamp").collect()
    return [((r["timestamp"] - T10) // MIN, round(r["filesize"], 6), round(r["download_filesize"], 6)) for r in out]


@pytest.mark.parametrize("start,end,expected", [
    (1, 2, [(0, 900.0, 900.0)]),
    (3, 12, [(0, 200.0, 200.0), (5, 500.0, 500.0), (10, 200.0, 200.0)]),
    (5, 6, [(5, 900.0, 900.0)]),
    (3, 5, [(0, 900.0, 900.0), (5, 0.0, 0.0)]),  # ends on a boundary
    (3, 3, [(0, 900.0, 0.0)]),  # zero duration: no download bytes
    (7, 3, [(5, 900.0, 900.0)]),  # reversed: one slice with all bytes
])
def test_edge_cases(spark, start, end, expected):
    assert slices(spark, start, end) == expected


def test_overlong_requests_give_no_slices(spark):
    df = spark.createDataFrame([(0, T10, 5.0)], "s BIGINT, e BIGINT, filesize DOUBLE")
    assert prorate(df, "s", "e", ["filesize"]).count() == 0


def test_bytes_are_conserved_and_buckets_counted(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(500):
        s = T10 + rng.randrange(0, 3 * 3600_000)
        e = s + rng.choice([0, 1, 299_999, 300_000, rng.randrange(0, 4 * 3600_000)])
        rows.append((s, e, float(rng.randrange(0, 10**9))))
    df = spark.createDataFrame(rows, "s BIGINT, e BIGINT, filesize DOUBLE").withColumn("id", F.monotonically_increasing_id())
    out = prorate(df, "s", "e", ["filesize"]).groupBy("id").agg(F.sum("filesize").alias("x"), F.count("*").alias("n"))
    got = {r["id"]: (r["x"], r["n"]) for r in out.collect()}
    for r in df.collect():
        x, n = got[r["id"]]
        assert x == pytest.approx(r["filesize"], rel=1e-9, abs=1e-6)
        first = r["s"] - r["s"] % 300_000
        last = max(first, r["e"] - r["e"] % 300_000)
        assert n == (last - first) // 300_000 + 1
