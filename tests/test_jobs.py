"""Jobs against brute-force versions, round trips and their laws."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.operators import kpi
from edgestat.plans import logs
from edgestat.queries import landed, streams, traffic
from edgestat.queries import logs as log_jobs
from edgestat.sources.tables import read_records, read_table
from tests.helpers import same_bag

GRID0, W = 1_709_510_400_000, 300_000
KPI_COLS = schemas.names(schemas.B2B_KPI)


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_accepted_plus_quarantined_is_every_record(spark, sf01):
    summary = {r["topic"]: r for r in traffic.line_acceptance_summary(spark, sf01).collect()}
    quarantined = traffic.line_quarantine(spark, sf01).groupBy("topic").count().collect()
    q = {r["topic"]: r["count"] for r in quarantined}
    for topic, r in summary.items():
        assert r["accepted"] + r["rejected"] == r["records"]
        assert q.get(topic, 0) == r["rejected"]


def test_kpi_stream_equals_store_plus_batch_kpi(spark, sf001):
    streamed = [r.asDict() for r in streams.b2b_kpi_stream(spark, sf001).collect()]
    batch = kpi.b2b_bucket_kpi(logs.b2b_slices(read_records(spark, sf001, "b2b_log_records")))
    seed = read_table(spark, sf001, "b2b_kpi_state")
    keys = list(schemas.B2B_KPI_KEYS)
    measures = [c for c in KPI_COLS if c not in keys and c != "format_timestamp"]
    merged = seed.unionByName(batch).groupBy(*keys).agg(
        F.max("format_timestamp").alias("format_timestamp"), *[F.sum(m).alias(m) for m in measures]
    )
    expected = [r.asDict() for r in merged.collect()]
    assert same_bag(streamed, expected, KPI_COLS) == []


def test_landing_stream_lands_each_accepted_record_once(spark, sf001):
    landed_rows = streams.b2b_landing_stream(spark, sf001)
    facts = log_jobs.b2b_fh_facts(spark, sf001).unionByName(log_jobs.b2b_hy_facts(spark, sf001)).unionByName(
        log_jobs.b2b_zte_facts(spark, sf001)
    )
    assert landed_rows.count() == facts.count()
    assert landed_rows.select("topic", "partition", "offset").distinct().count() == facts.count()


def test_replay_check_is_empty(spark, sf001):
    assert streams.kpi_stream_replay_check(spark, sf001).count() == 0


def test_rehomed_store_reads_back_distinct_facts(spark, sf01):
    out = landed.landed_b2b_rehomed(spark, sf01)
    facts = read_table(spark, sf01, "b2b_landed_facts").select(*schemas.names(schemas.B2B_FACT)).distinct()
    assert out.count() == facts.count()


def _slices_pd(spark, root):
    return logs.b2b_slices(read_records(spark, root, "b2b_log_records")).select("reqdomain", "timestamp", "filesize").toPandas()


def test_p95_bandwidth_brute_force(spark, sf01):
    sl = _slices_pd(spark, sf01)
    sl = sl[(sl.timestamp >= GRID0) & (sl.timestamp <= GRID0 + 47 * W)]
    per = sl.groupby(["reqdomain", "timestamp"]).filesize.sum()
    want = {}
    for dom, s in per.groupby(level=0):
        vals = {ts: v * 8 / 300 / 1e6 for (_, ts), v in s.items()}
        grid = [vals.get(GRID0 + i * W, 0.0) for i in range(48)]
        srt = sorted(grid)
        peak = max(grid)
        want[dom] = (srt[math.ceil(0.95 * 48) - 1], peak, GRID0 + grid.index(peak) * W)
    got = {r["reqdomain"]: (r["p95_mbps"], r["peak_mbps"], r["peak_time_stamp"]) for r in traffic.b2b_domain_p95_bandwidth(spark, sf01).collect()}
    assert set(got) == set(want)
    for d, (p, m, t) in want.items():
        assert got[d][0] == pytest.approx(p) and got[d][1] == pytest.approx(m) and got[d][2] == t


def test_traffic_anomalies_brute_force(spark, sf01):
    sl = _slices_pd(spark, sf01)
    per = sl.groupby(["reqdomain", "timestamp"]).filesize.sum()
    want = set()
    for dom, s in per.groupby(level=0):
        vals = {ts: v for (_, ts), v in s.items()}
        grid = [vals.get(GRID0 + i * W, 0.0) for i in range(48)]
        for i in range(12, 48):
            prev = sorted(grid[i - 12:i])
            med = (prev[5] + prev[6]) / 2
            if grid[i] > 3 * med and grid[i] > 0:
                want.add((dom, GRID0 + i * W))
    got = {(r["reqdomain"], r["time_stamp"]) for r in traffic.b2b_traffic_anomalies(spark, sf01).collect()}
    assert got == want


def test_peak_concurrency_brute_force(spark, sf01):
    facts = read_table(spark, sf01, "ott_landed_facts").select("server_ip", "starttime", "endtime").collect()
    events = defaultdict(lambda: defaultdict(int))
    servers = set()
    for r in facts:
        servers.add(r["server_ip"])
        a = -(-r["starttime"] // 1000) * 1000
        b = (r["endtime"] // 1000) * 1000
        if a <= b:
            events[r["server_ip"]][a] += 1
            events[r["server_ip"]][b + 1000] -= 1
    want = {}
    for s in servers:
        run, best, at = 0, 0, None
        for t in sorted(events[s]):
            run += events[s][t]
            if run > best:
                best, at = run, t
        want[s] = (best, at)
    got = {r["server_ip"]: (r["peak"], r["peak_at"]) for r in traffic.ott_peak_concurrency(spark, sf01).collect()}
    assert got == want


def test_forecast_matches_least_squares(spark, sf01):
    sl = _slices_pd(spark, sf01)
    sl = sl[(sl.timestamp >= GRID0) & (sl.timestamp <= GRID0 + 47 * W)]
    per = sl.groupby(["reqdomain", "timestamp"]).filesize.sum()
    got = {r["reqdomain"]: r["forecast_bytes"] for r in streams.bandwidth_forecast(spark, sf01).collect()}
    for dom, s in list(per.groupby(level=0))[:50]:
        vals = {ts: v for (_, ts), v in s.items()}
        y = np.array([vals.get(GRID0 + i * W, 0.0) for i in range(48)])
        slope, intercept = np.polyfit(np.arange(48), y, 1)
        want = max(0.0, float(sum(intercept + slope * k for k in range(48, 60))))
        assert got[dom] == pytest.approx(want, rel=1e-6, abs=1e-3)


def test_heavy_hitters_and_quantile_ranks(spark, sf01):
    req = logs.b2b_requests(read_records(spark, sf01, "b2b_log_records")).select("reqdomain", "reqendtime", "firsttime").toPandas()
    req["hour"] = ((req.reqendtime + 8 * 3600_000) // 3600_000)
    hh = streams.b2b_heavy_hitter_domains_approx(spark, sf01).toPandas()
    q = streams.b2b_latency_quantiles_approx(spark, sf01).toPandas()
    counts = req.groupby(["hour", "reqdomain"]).size()
    totals = req.groupby("hour").size()
    must = {(h, d) for (h, d), c in counts.items() if c >= 0.01 * totals[h]}
    assert len(hh) == len(must)
    for _, r in q.sample(min(200, len(q)), random_state=1).iterrows():
        h = int(r["hour"][-2:])
        vals = np.sort(req[(req.reqdomain == r["reqdomain"]) & (((req.hour) % 24) == h)].firsttime.values)
        n = len(vals)
        assert n == r["requests"]
        for col, qq in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - math.ceil(qq * n)) for k in ranks) <= 0.01 * n + 1
