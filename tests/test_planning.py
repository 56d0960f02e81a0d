"""Capacity, billing, service levels, reach, gaps and repairs against plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from edgestat.operators.quantiles import exact_quantiles
from edgestat.plans import capacity, health, landed, logs
from edgestat.queries import planning
from edgestat.sinks.reach_store import ReachStore
from edgestat.sources.tables import read_records

BUCKET = 300_000
SLICES = "server_ip string, reqdomain string, timestamp long, filesize double"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_capacity_levels_match_their_own_sums(spark):
    slices = [("a", None, 0, 10.0), ("a", None, BUCKET, 5.0), ("b", None, BUCKET, 7.0), ("c", None, 0, 1.0), ("x", None, 0, 4.0)]
    places = [("a", "north", "g1"), ("a", "south", "g2"), ("b", "north", "g1"), ("c", None, "g3"), ("idle", "north", "g1")]
    out = capacity.capacity_report(spark.createDataFrame(slices, SLICES), spark.createDataFrame(places, "busi_ipv4 string, region string, busi_grpname string"))
    found = {(r.level, r.region, r.busi_grpname, r.server_ip): (r.servers, r.bytes, round(r.peak_mbps * BUCKET * 125, 6)) for r in out.collect()}
    wanted = {}
    at = [(*place, when, size) for server, _, when, size in slices for place in [(r, g, server) for s, r, g in places if s == server] or [(None, None, server)]]
    for level, depth in capacity.LEVELS.items():
        groups = defaultdict(list)
        for row in at:
            groups[(*row[:depth], *[None] * (3 - depth))].append(row)
        for key, rows in groups.items():
            peak = max(sum(r[4] for r in rows if r[3] == when) for when in {r[3] for r in rows})
            wanted[level, *key] = (len({r[2] for r in rows}), sum(r[4] for r in rows), peak)
    assert found == wanted and ("region", None, None, None) in found


@pytest.mark.parametrize("steps", [3, 4096])
def test_quantiles_equal_a_full_sort(spark, monkeypatch, steps):
    monkeypatch.setattr("edgestat.operators.quantiles.STEPS", steps)
    groups = {
        "many": [math.sin(i) * 10 ** (i % 7) for i in range(2500)], "equal": [0.25] * 40, "one": [-3.0],
        "wide": [1.7e308, -1.7e308, 0.0, -0.0, 5e-324, 1.0], "ties": [1.0, 2.0, 2.0, 2.0, 3.0] * 9,
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), (None, 1.0)]
    shares = {"low": 1, "p50": 500, "p95": 950, "p999": 999, "top": 1000}
    out = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", shares).collect()
    assert {r.g for r in out} == set(groups)
    for r in out:
        values = sorted(groups[r.g])
        assert r.n == len(values)
        assert [r[name] for name in shares] == [values[(len(values) * share + 999) // 1000 - 1] for share in shares.values()]


def test_reach_is_near_the_exact_count_and_late_records_touch_one_hour(spark, tmp_path):
    hour = 1_709_510_400_000  # 08:00 at +08:00
    rows = [("big", f"s{i % 9000}", hour + i % 3 * 3_600_000) for i in range(20_000)] + [("small", "s1", hour), ("small", "s1", hour + 3_600_000)]
    store = ReachStore(spark, str(tmp_path / "reach"))
    frame = lambda rows: spark.createDataFrame(rows, "reqdomain string, server_ip string, reqendtime long")
    store.add(frame(rows), 0)
    before = {p.name: len(list(p.rglob("*.parquet"))) for p in (tmp_path / "reach").glob("hour=*")}
    late = [("small", "s2", hour)]
    store.add(frame(late), 1)
    store.add(frame(late), 1)  # written again, as after a restart
    after = {p.name: len(list(p.rglob("*.parquet"))) for p in (tmp_path / "reach").glob("hour=*")}
    assert [h for h in after if after[h] != before[h]] == ["hour=2024-03-04-08"]
    out = {(r.first_hour, r.last_hour, r.reqdomain): r for r in store.reach([("2024-03-04 08", "2024-03-04 08"), ("2024-03-04 08", "2024-03-04 10"), ("2024-03-05 08", "2024-03-05 09")]).collect()}
    assert len(out) == 4
    for (first, last, domain), r in out.items():
        own = [s for d, s, t in rows + late if d == domain and (t == hour or last != first)]
        assert r.requests == len(own) and abs(r.servers - len(set(own))) <= max(1, 0.05 * len(set(own)))


def test_bills_add_up_and_name_what_nobody_pays(spark):
    domains = [("A.com ", "one"), ("a.com:80", "one"), ("a.com", None), ("b.com", "one"), ("b.com", "two"), ("c.com", None)]
    slices = [("s", "a.COM:443", 0, 10.0), ("s", "a.com", 0, 5.0), ("s", "b.com", BUCKET, 3.0), ("s", "c.com", 0, 2.0), ("s", "d.com", 0, 1.0), ("s", "a.com", 48 * BUCKET, 99.0)]
    traffic = capacity.billed(spark.createDataFrame(slices, SLICES), spark.createDataFrame(domains, "domain string, busi_name string"), 0, 48)
    out = {r.busi_name: (r.domains, r.bytes, r.p95_mbps, round(r.peak_mbps * BUCKET * 125, 6)) for r in capacity.bills(traffic, 0, 48).collect()}
    assert out == {"one": (1, 15.0, 0.0, 15.0), None: (3, 6.0, 0.0, 3.0)}
    assert {r.domain: (r.reason, r.bytes) for r in capacity.unbilled(traffic).collect()} == {
        "b.com": ("several customers", 3.0), "c.com": ("no customer name", 2.0), "d.com": ("unknown domain", 1.0)
    }


def test_billing_counts_redelivered_records_once(spark, small):
    bills = planning.b2b_billing_run(spark, small)
    records = read_records(spark, small, "b2b_log_records")
    slices = logs.b2b_slices(records.where("value is not null").dropDuplicates(["topic", "value"]))
    last = planning.GRID_FIRST_MS + (planning.GRID_BUCKETS - 1) * BUCKET
    assert math.isclose(bills.agg(F.sum("bytes")).first()[0], slices.where(F.col("timestamp").between(planning.GRID_FIRST_MS, last)).agg(F.sum("filesize")).first()[0], rel_tol=1e-9)


def test_gaps_are_hours_with_samples_and_no_lines(spark):
    hour = 3_600_000
    samples = [("a", 8 * hour), ("a", 8 * hour + 5), ("a", 9 * hour), ("a", 10 * hour), ("b", 8 * hour), (None, 8 * hour)]
    lines = [("a", 9 * hour + 7), ("a", 9 * hour + 3), ("b", 9 * hour), ("c", 8 * hour)]
    out = health.shipping_gaps(*[spark.createDataFrame(rows, f"server_ip string, {time} long") for rows, time in ((samples, "cpu_time_stamp"), (lines, "time"))])
    assert sorted((r.server_ip, r.hour, r.samples, r.last_log_time) for r in out.collect()) == [
        ("a", "1970-01-01 16", 2, None), ("a", "1970-01-01 18", 1, 9 * hour + 7), ("b", "1970-01-01 16", 1, None)
    ]


def test_a_crash_while_switching_keeps_the_last_version(spark, tmp_path):
    store = str(tmp_path / "store")
    version = lambda n: spark.createDataFrame([(n, "v")], "n int, vendor string")
    landed.write_versioned(spark, version(1), store, ["vendor"])
    (tmp_path / "store" / landed.POINTERS / "000000000001").mkdir()  # a pointer cut short
    assert landed.read_current(spark, store).first()["n"] == 1
    landed.write_versioned(spark, version(2), store, ["vendor"])
    assert landed.read_current(spark, store).first()["n"] == 2
