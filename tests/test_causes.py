"""Joins on time, and the jobs built on them, against brute force."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgestat.operators.timejoins import latest_before, overlaps
from edgestat.plans import causes
from edgestat.queries import causes as jobs
from edgestat.queries import landed, logs, streams, traffic


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("abcde"), rng.randrange(0, 5_000)) for i in range(300)] + [(900, None, 10), (901, "a", None), (902, "a", -3), (903, "z", 99)]
    history = [(rng.choice("abcd"), t, rng.randrange(9)) for t in rng.choices([*range(0, 400, 7), *range(3_000, 4_000, 50)], k=150)] + [(None, 5, 1), ("a", None, 1)]
    out = latest_before(
        spark.createDataFrame(rows, "id int, k string, at long"), spark.createDataFrame(history, "k string, seen long, v int"), "k", "at", "seen", chunk_ms=100
    ).collect()
    assert len(out) == len(rows)
    for r in out:
        past = [(seen, v) for k, seen, v in history if None not in (k, seen, r.k, r.at) and k == r.k and seen <= r.at]
        assert (r.latest and (r.latest.seen, r.latest.v)) == (max(past) if past else None)


def test_overlaps_match_brute_force_and_come_once(spark):
    rng = random.Random(5)
    minute = 60_000
    length = lambda: rng.choice([0, 1, minute, 7 * minute, 90 * minute, 3_000 * minute, 54 * 365 * 1_440 * minute])
    rows = [(i, rng.choice("ab"), s, s + length()) for i in range(150) for s in [rng.randrange(-500 * minute, 900 * minute)]] + [(900, None, 0, 9), (901, "a", 9, 0), (902, "a", None, 5)]
    spans = [(i, rng.choice("ab"), 5 * minute * s, 5 * minute * (s + n) - 1) for i in range(60) for s, n in [(rng.randrange(-90, 150), rng.randrange(1, 30))]]
    found = overlaps(
        spark.createDataFrame(rows, "id int, k string, lo long, hi long"), spark.createDataFrame(spans, "id int, k string, a long, b long"), "k",
        (F.col("lo"), F.col("hi")), (F.col("a"), F.col("b")),
    ).select("row.id", "span.id").collect()
    wanted = [(i, j) for i, k, lo, hi in rows if None not in (k, lo, hi) and lo <= hi for j, m, a, b in spans if k == m and lo <= b and hi >= a]
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_request_load_matches_brute_force(spark, sf01):
    loads = defaultdict(lambda: defaultdict(float))
    for r in streams.cpu_counter_rates(spark, sf01).collect():
        if r.mode not in (None, "idle"):
            loads[r.server_ip][r.cpu_time_stamp] += r.rate
    parsed = [(1, f) for f in (logs.b2b_fh_requests, logs.b2b_hy_requests, logs.b2b_zte_requests)] + [(1000, f) for f in (logs.ott_fh_requests, logs.ott_hw_requests, logs.ott_zte_requests)]
    wanted = {}
    for unit, job in parsed:
        for r in job(spark, sf01).collect():
            seen = max((t for t in loads[r.server_ip] if t <= r.reqstarttime), default=None)
            wanted[r.topic, r.partition, r.offset] = (r.firsttime / unit, seen, seen and r.reqstarttime - seen, seen and loads[r.server_ip][seen])
    out = jobs.request_cpu_load(spark, sf01).collect()
    assert len(out) == len(wanted)
    for r in out:
        first, seen, age, busy = wanted[r.topic, r.partition, r.offset]
        assert (r.first_byte_s, r.cpu_time_stamp, r.age_ms) == (first, seen, age)
        assert r.busy_cores == (busy and pytest.approx(busy))
    assert any(r.busy_cores is not None for r in out)


def test_incident_impact_matches_brute_force(spark, sf01):
    facts = landed.landed_b2b_rehomed(spark, sf01).collect()
    by_domain = defaultdict(list)
    for f in facts:
        by_domain[f.reqdomain].append(f)
    wanted = defaultdict(lambda: [0, 0, 0, 0.0])
    for i in traffic.b2b_origin_incidents(spark, sf01).collect():
        for f in by_domain[i.reqdomain]:
            if min(f.reqstarttime, f.reqendtime) < i.end_time and max(f.reqstarttime, f.reqendtime) >= i.start_time:
                sums = wanted[i.reqdomain, i.start_time, i.end_time, f.city.strip(" \t")]
                for n, value in enumerate((1, f.httpstatus_5xx == 1, f.hit_status == 1, f.filesize)):
                    sums[n] += value
    out = jobs.b2b_incident_impact(spark, sf01).collect()
    assert len(out) == len(wanted) > 100
    for r in out:
        assert [*r[4:]] == pytest.approx(wanted[tuple(r[:4])])


def test_a_server_without_busy_modes_has_no_load(spark):
    rates = spark.createDataFrame([("s", 1, "idle", 0.9), ("s", 2, None, 0.1), ("s", 3, "user", 0.5), ("s", 3, "system", 0.25)], "server_ip string, cpu_time_stamp long, mode string, rate double")
    assert [tuple(r) for r in causes.cpu_load(rates).collect()] == [("s", 3, 0.75)]
