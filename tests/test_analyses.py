"""Traffic analyses over a few literal requests, checked by hand.

All lines are made up. Each web request lies within one five-minute bucket
unless it says otherwise.
"""

import pytest

from edgestat.operators import b2b_layouts, ott_layouts
from edgestat.plans import concurrency, logs, traffic
from edgestat.operators import kpi
from tests.helpers import envelope, records
from tests.test_layouts import FH_B2B, FH_OTT, LIVE

BUCKET = 300_000
TEN = 1704074400000  # 2024-01-01 10:00 at +08:00


def web(minute: int, until: int | None = None, server="192.0.2.1", domain="a.example.com", status="200", origin="200", cache="TCP_MISS", size=600):
    fields = FH_B2B.split("|")
    fields[1], fields[6], fields[11], fields[12], fields[14], fields[31], fields[41] = server, domain, status, cache, str(size), "60", origin
    fields[15] = f"2024/01/01 10:{minute:02d}:00.000"
    fields[16] = f"2024/01/01 10:{minute + 1 if until is None else until:02d}:00.000"
    fields[17] = fields[15]
    return b2b_layouts.FH_TOPIC, envelope("|".join(fields))


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows}


def test_web_kpis_count_errors_and_hits(spark):
    lines = [web(1, status="404", origin="404"), web(1, status="404"), web(2, status="502", origin="503", cache="TCP_MEM_HIT"), web(2, origin="500"), web(3, until=8, cache="TCP_HIT", size=1000)]
    out = by(kpi.b2b_bucket_kpi(logs.b2b_slices(records(spark, lines))).collect(), "time_stamp")
    first, second = out[TEN,], out[TEN + BUCKET,]
    assert [first[c] for c in ("total", "httpstatus_4xx_count", "upstream_4xx_count", "httpstatus_5xx_count", "upstream_5xx_count", "sum_hitstatus")] == [5, 1, 1, 1, 2, 2]
    assert (first["sum_filesize"], first["sum_hitfilesize"]) == pytest.approx((4 * 600 + 400, 600 + 400))
    assert (second["total"], second["sum_filesize"], second["sum_hitfilesize"], second["sum_upstream_filesize"]) == pytest.approx((1, 600, 600, 36))


@pytest.mark.parametrize("code", ["200", "206", "301", "302", "403", "404", "502", "503"])
def test_video_kpis_count_codes(spark, code):
    fields = FH_OTT.split("|")
    at = fields.index("200")
    fields[at], fields[13], fields[14] = code, "20240101T100100.000", "20240101T100200.000"
    row = kpi.ott_bucket_kpi(logs.ott_slices(records(spark, [(ott_layouts.FH_TOPIC, envelope("|".join(fields)))]))).first()
    assert row["viewtype"] == LIVE and row["total"] == 1
    assert {c: row[f"count_{c}"] for c in ("200", "206", "301", "302", "403", "404", "502", "503")} == {c: int(c == code) for c in ("200", "206", "301", "302", "403", "404", "502", "503")}
    assert (row["count_4xx"], row["count_5xx"]) == (int(code[0] == "4"), int(code[0] == "5"))


def test_origin_incidents_merge_neighbouring_buckets(spark):
    lines = [
        web(1, until=7, origin="500", status="500"), web(6, origin="502", server="192.0.2.2"), web(6), web(12), web(12),
        web(21, origin="500"), web(21, domain="b.example.com"),
    ]
    out = by(traffic.origin_incidents(logs.b2b_slices(records(spark, lines)), 0.5).collect(), "reqdomain", "start_time")
    assert set(out) == {("a.example.com", TEN), ("a.example.com", TEN + 4 * BUCKET)}
    first = out["a.example.com", TEN]
    assert first["end_time"] == TEN + 2 * BUCKET and first["worst_share"] == 1.0
    assert [first[c] for c in ("requests", "origin_errors", "client_errors", "servers")] == [3, 2, 1, 2]


def test_group_balance_counts_idle_servers(spark):
    servers = spark.createDataFrame([("192.0.2.1", "r", "g"), ("192.0.2.1", "s", "g"), ("192.0.2.2", "r", "g"), ("192.0.2.3", "r", "g"), ("192.0.2.2", "r", "h"), (None, "r", "h")], "busi_ipv4 string, region string, busi_grpname string")
    slices = logs.b2b_slices(records(spark, [web(1, size=100), web(2, size=200), web(1, server="192.0.2.2", size=300), web(6, server="192.0.2.2", size=0), web(1, server="192.0.2.9")]))
    out = by(traffic.group_balance(slices, servers).collect(), "busi_grpname", "time_stamp")
    assert len(out) == 4
    row = out["g", TEN]
    assert (row["members"], row["idle"], row["bytes"], row["busiest_server"], row["busiest_bytes"], row["peak_to_mean"]) == (3, 1, 600, "192.0.2.1", 300, 1.5)
    assert out["g", TEN + BUCKET]["peak_to_mean"] is None and out["h", TEN]["members"] == 1


def test_corrections_are_what_redelivery_added(spark):
    lines = [web(1), web(1), web(1), web(2, size=7), (b2b_layouts.FH_TOPIC, "bad"), (b2b_layouts.FH_TOPIC, "bad"), (b2b_layouts.FH_TOPIC, None), (b2b_layouts.FH_TOPIC, None)]
    every = records(spark, lines)
    surplus = traffic.surplus_deliveries(every)
    assert sorted(r["offset"] for r in surplus.collect()) == [1, 2, 5]
    whole, less, once = (kpi.b2b_bucket_kpi(logs.b2b_slices(r)).first() for r in (every, surplus, every.dropDuplicates(["topic", "value"])))
    for measure in ("total", "sum_filesize", "sum_sendtime", "sum_upstream_filesize"):
        assert whole[measure] - less[measure] == pytest.approx(once[measure])


def test_peaks_with_requests_shorter_than_a_second(spark):
    facts = spark.createDataFrame([("a", 1000, 3000), ("a", 2000, 2500), ("a", 3000, 3000), ("a", 2100, 2200), ("b", 1100, 1900), ("c", 5000, 4000)], "server_ip string, starttime long, endtime long")
    out = {r["server_ip"]: (r["peak"], r["peak_at"]) for r in concurrency.peak_concurrency(facts).collect()}
    assert out == {"a": (2, 2000), "b": (0, None), "c": (0, None)}


def test_accepted_lines_do_not_carry_the_raw_line(spark):
    slices = logs.b2b_slices(records(spark, [web(1)]))
    plan = slices.groupBy("reqdomain").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "value" not in plan.split("Generate inline")[1].split("\n")[0]
