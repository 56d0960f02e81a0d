"""Literal fixtures: one invented request written in every vendor layout.

Server 192.0.2.1 sends 540 MiB (566231040 bytes) on 2024-01-01 from 10:03:00
to 10:12:00 at +08:00: start 1704074580000, end 1704075120000, rate 1.0
MiB/s. Origin bytes 56623104, latency 250 ms, domain a.example.com, view
type live. All lines are made up for the test.
"""

import pytest

from edgestat import schemas
from edgestat.operators import b2b_layouts, normalize, ott_layouts
from edgestat.plans import metrics
from tests.helpers import envelope, records

START, END = 1704074580000, 1704075120000
LIVE = "直播"

FH_B2B = "2024/01/01 10:12:00|192.0.2.1|-|-|-|-|a.example.com:80|-|-|-|-|200|TCP_MISS|-|566231040|2024/01/01 10:03:00.000|2024/01/01 10:12:00.000|2024/01/01 10:03:00.250|-|-|-|-|-|-|-|-|-|-|-|-|-|56623104|-|-|-|-|-|-|-|-|-|200|-|-|-|-"
HY_B2B = "20240101T021200Z|192.0.2.1|-|-|-|-|a.example.com|-|-|-|-|200|TCP_MISS|-|566231040|20240101T020300.000Z|20240101T021200.000Z|20240101T020300.250Z|-|-|-|-|-|-|-|-|-|-|-|-|-|56623104|-|-|-|-|-|-|-|-|-|200|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-"
ZTE_B2B = '192.0.2.1 "a.example.com" 0.250 [01/Jan/2024:10:12:00 +0800] "GET /v HTTP/1.1" 200 566231040 56623104 "-" "agent" "540.000" "MISS" 200'
FH_OTT = "-|-|-|-|-|-|-|01|-|-|-|-|-|20240101T100300.000|20240101T101200.000|-|-|-|-|-|-|192.0.2.1|-|-|-|566231040|-|-|-|-|-|-|-|-|-|200|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|56623104|-|-|-|-|-"
HW_OTT = "-|-|-|-|192.0.2.1:80|-|-|-|-|-|-|-|-|201|-|-|-|-|-|-|566231040|-|-|20240101T020300Z|20240101T021200Z|-|200|-|56623104|-|-|250|-|-|-|-|-"
ZTE_OTT = "-|-|192.0.2.1|-|-|-|-|-|20240101 10:03:00.000|20240101 10:12:00.000|-|-|-|-|566231040|-|-|-|-|-|-|-|-|2|-|-|-|-|-|-|-|-|250|-|-|-|-|200|-|-|-|-|-|-|-|-|200|-|-|-|56623104"
FH_HDP = "-|-|-|-|-|-|01|-|-|-|20240101101200|540|552960|-|250|-|-|-|-|-|-|-|-"
FH_HLS = "-|-|-|-|-|-|01|-|20240101101200|-|-|540|552960|-|-|-|250|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-|-"
FH_ERR = "01|-|-|-|-|-|-|-|-|192.0.2.1|20240101101200|-|-|-|-"
HW_ACC = "-|2024-01-01 10:12:00|250|540000|-|000000001000/ch1.m3u8|-|200|566231040|-|-|-|-|-|-|192.0.2.1:80|200"
ZTE_ACC = "-|-|192.0.2.1|-|-|-|-|20240101 10:12:00|-|-|-|-|-|540000|566231040|-|-|-|-|-|-|-|-|-|-|-|-|000000001000|-|-|-|-|250|-|-|-|-|200"


def parse_one(spark, layout, message, **env):
    df = records(spark, [(layout.topic, envelope(message, **env))])
    rows = normalize.parse(df, [layout]).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("layout,message", [
    (b2b_layouts.fh_requests(), FH_B2B), (b2b_layouts.hy_requests(), HY_B2B), (b2b_layouts.zte_requests(), ZTE_B2B),
])
def test_web_requests(spark, layout, message):
    r = parse_one(spark, layout, message)
    assert r["reason"] is None
    assert r["server_ip"] == "192.0.2.1" and r["reqdomain"] == "a.example.com"
    assert r["filesize"] == 566231040.0 and r["upstream_filesize"] == 56623104.0
    assert (r["reqstarttime"], r["reqendtime"], r["sendtime"]) == (START, END, END - START)
    assert r["firsttime"] == pytest.approx(0.25)
    assert r["httpstatus"] == "200" and r["reqhitstatus"] in ("TCP_MISS", "MISS")


@pytest.mark.parametrize("layout,message,start,end,log_time", [
    (b2b_layouts.fh_facts(), FH_B2B, START, END, END),
    (b2b_layouts.hy_facts(), HY_B2B, START, END, END),
    (b2b_layouts.zte_facts(), ZTE_B2B, END, END + 540000, END),
])
def test_web_facts(spark, layout, message, start, end, log_time):
    r = parse_one(spark, layout, message)
    assert r["reason"] is None
    assert (r["timestamp"], r["reqstarttime"], r["reqendtime"]) == (log_time, start, end)
    assert r["city"] == "CityA" and r["count"] == 1
    assert r["res"] == pytest.approx(1.0)
    assert r["hit_status"] == 0 and r["hit_filesize"] == 0.0
    if layout.name == "b2b_zte_facts":
        assert r["upstream_filesize"] == 0.0 and r["upres"] == 0.0
    else:
        assert r["upres"] == pytest.approx(0.1)


@pytest.mark.parametrize("layout,message,firsttime", [
    (ott_layouts.fh_requests(), FH_OTT, 0.0), (ott_layouts.hw_requests(), HW_OTT, 250.0),
    (ott_layouts.zte_requests(), ZTE_OTT, 250.0),
])
def test_video_requests(spark, layout, message, firsttime):
    r = parse_one(spark, layout, message)
    assert r["reason"] is None
    assert r["server_ip"] == "192.0.2.1" and r["viewtype"] == LIVE
    assert (r["reqstarttime"], r["reqendtime"]) == (START, END)
    assert r["filesize"] == 566231040.0 and r["upstream_filesize"] == 56623104.0
    assert r["firsttime"] == firsttime and r["httpstatus"] == "200"


@pytest.mark.parametrize("layout,message,start,res,flag", [
    (ott_layouts.fh_hdp_facts(), FH_HDP, START, 1.0, "httpstatus_2xx"),
    (ott_layouts.fh_hls_facts(), FH_HLS, START, 1.0, "httpstatus_2xx"),
    (ott_layouts.fh_error_facts(), FH_ERR, END, 0.0, "httpstatus_5xx"),
    (ott_layouts.hw_facts(), HW_ACC, START, 1.0, "httpstatus_2xx"),
    (ott_layouts.zte_facts(), ZTE_ACC, START, 1.0, "httpstatus_2xx"),
])
def test_video_facts(spark, layout, message, start, res, flag):
    r = parse_one(spark, layout, message)
    assert r["reason"] is None
    assert (r["starttime"], r["endtime"]) == (start, END)
    assert r["server_ip"] == "192.0.2.1" and r["viewtype"] == LIVE
    assert r["res"] == pytest.approx(res) and r[flag] == 1 and r["total"] == 1


def test_dirty_lines_are_quarantined_with_a_reason(spark):
    fh = b2b_layouts.fh_requests()
    cases = [
        (FH_B2B + "|||", None),  # trailing delimiters are dropped
        (FH_B2B[: FH_B2B.rindex("|")] + "|", "field_count"),  # last field empty -> 45 fields
        ("a|b|c", "field_count"),
        (FH_B2B.replace("|566231040|", "|TCP_MEM_HIT|"), "bad_number"),
        (FH_B2B.replace("10:03:00.000", "10:03:00.5"), "bad_time"),
    ]
    df = records(spark, [(fh.topic, envelope(m)) for m, _ in cases] + [(fh.topic, "{not json"), (fh.topic, None)])
    got = [r["reason"] for r in normalize.parse(df, [fh]).orderBy("offset").collect()]
    assert got == [c for _, c in cases] + ["bad_envelope", "bad_envelope"]


def test_null_response_time_gives_zero_latency(spark):
    r = parse_one(spark, b2b_layouts.hy_requests(), HY_B2B.replace("20240101T020300.250Z", "NULL"))
    assert r["reason"] is None and r["firsttime"] == 0.0


def test_zte_domain_rule_differs_between_readings(spark):
    line = ZTE_B2B.replace("a.example.com", "a.example.org")
    assert parse_one(spark, b2b_layouts.zte_requests(), line)["reason"] is None
    assert parse_one(spark, b2b_layouts.zte_facts(), line)["reason"] == "bad_domain"


def test_reversed_direct_video_is_rejected(spark):
    line = FH_OTT.replace("20240101T101200.000", "20240101T095900.000")
    assert parse_one(spark, ott_layouts.fh_requests(), line)["reason"] == "end_before_start"


def test_city_from_padded_or_missing_tags(spark):
    assert parse_one(spark, b2b_layouts.fh_facts(), FH_B2B, tags=["  CityA\t"])["city"] == "CityA"
    assert parse_one(spark, b2b_layouts.fh_facts(), FH_B2B, tags=[])["city"] == "未知城市"
    assert parse_one(spark, b2b_layouts.fh_facts(), FH_B2B, tags=None)["city"] == "未知城市"


def test_cpu_sample_forms(spark):
    base = '{"name": "node_cpu_seconds_total", "timestamp": "2024-01-01T10:03:00%s", "value": %s, "labels": %s}'
    labels = '{"instance": "edge-192.0.2.1", "dc": "CityA", "business": "ott", "group": "g1", "vendor": "zte", "mode": "idle", "cpu": "0"}'
    as_string = '"' + labels.replace('"', '\\"') + '"'
    rows = [
        base % ("", '"1234.5"', labels),
        base % ("Z", "12345678.5", as_string),
        base % ("", '"NaN"', labels),
        base % ("", '"1e5"', labels),
        base % ("", '"7"', labels.replace("edge-192.0.2.1", "edge")),
        '{"name": "node_load1", "timestamp": "2024-01-01T10:03:00", "value": "1", "labels": {}}',
        "{truncated",
    ]
    df = records(spark, [("node_metrics", v) for v in rows])
    got = metrics.cpu_samples(df).orderBy("offset").collect()
    assert [r["offset"] for r in got] == [0, 1]
    assert got[0]["server_ip"] == "192.0.2.1" and got[0]["city"] == "CityA" and got[0]["value"] == 1234.5
    assert got[0]["cpu_time_stamp"] == START and got[1]["value"] == 12345678.5


def test_request_schema_matches(spark):
    df = records(spark, [("cdn_b2b_fh", envelope(FH_B2B))])
    out = normalize.accepted(normalize.parse(df, [b2b_layouts.fh_requests()]), schemas.B2B_REQUEST)
    assert out.schema.simpleString().endswith(schemas.B2B_REQUEST.simpleString()[len("struct<"):])


@pytest.mark.parametrize(
    "value, accepted",
    [
        ('{"message": "a|b", "tags": ["x"]}', True), (' {"message" : "a"} \n', True), ('{"o": {"message": 5}, "message": "a"}', True), ('{"message": "say \\"message\\": 5"}', True),
        ('{"message": ["a"]}', False), ('{"message": 5}', False), ('{"message": {"a": 1}}', False), ('{"message": null}', False),
        ('{"message": "a"} x', False), ('{"message": "a"}, {"message": "b"}', False), ('{"message": "a"', False), ('[{"message": "a"}]', False), ("", False), (None, False),
    ],
)
def test_only_one_json_object_with_a_string_message_is_an_envelope(spark, value, accepted):
    rows = records(spark, [(b2b_layouts.TOPICS[0], value)])
    reason = normalize.parse(rows, b2b_layouts.request_layouts()).first()["reason"]
    assert (reason != normalize.BAD_ENVELOPE) == accepted


def test_an_envelope_is_parsed_once(spark):
    parsed = normalize.parse(records(spark, [(b2b_layouts.FH_TOPIC, envelope(FH_B2B))]).repartition(1), b2b_layouts.request_layouts())
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
