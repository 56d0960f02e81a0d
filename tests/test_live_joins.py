"""Streams that match or remember records: against brute force, in any order and with restarts."""

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.operators import b2b_layouts, ott_layouts
from edgestat.plans import logs
from edgestat.sources.tables import read_records
from edgestat.streaming import error_load
from edgestat.streaming.feed import record_files

HOUR = 3_600_000


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def metric(server: str, ms: int) -> str:
    """A made-up CPU sample."""
    when = datetime.fromtimestamp(ms / 1000, timezone(timedelta(hours=8))).strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps({"name": "node_cpu_seconds_total", "timestamp": when, "value": "1.5", "labels": {"instance": f"edge-{server}", "mode": "user", "cpu": "0"}})


def test_errors_meet_samples_in_any_order_and_after_a_restart(spark, small, tmp_path):
    web, video = (read_records(spark, small, t) for t in ("b2b_log_records", "ott_log_records"))
    failed = [r for r in error_load.errors(web, video).collect() if r.server_ip]
    rng, rows = random.Random(2), []
    for i, r in enumerate(failed[:60] * 3):
        ms = (r.reqendtime + rng.choice([-301_000, -299_000, -60_000, 0, 200_000, 299_000, 400_000])) // 1000 * 1000
        seen = datetime.fromtimestamp((ms + rng.choice([0, 60_000, 2 * HOUR, 4 * HOUR])) / 1000, timezone.utc)
        rows.append((None, metric(r.server_ip, ms), "node_metrics", i % 3, i, seen, 0))
    metrics = spark.createDataFrame(rows, schemas.RECORDS)
    sampled = error_load.samples(metrics).collect()
    wanted = Counter(
        (e.topic, e.partition, e.offset, s.partition, s.offset) for e in failed for s in sampled
        if not e.late and not s.late and e.server_ip == s.server_ip and abs(e.reqendtime - s.cpu_time_stamp) <= error_load.WITHIN_MS
    )
    tables = {"web": web, "video": video, "metrics": metrics}
    found = None
    for part, names in enumerate((["metrics"], ["web"], ["video", "web", "metrics"])):
        for name, table in tables.items():
            share = F.pmod(F.xxhash64("partition"), F.lit(2)) == (0 if part < 2 else 1)
            share = share if name in names else F.lit(False)
            share = F.lit(True) if name == "video" and name in names else share
            table.where(share).write.mode("append").parquet(f"{tmp_path}/{name}")
        sources = [record_files(spark, f"{tmp_path}/{name}") for name in tables]
        found = error_load.run(spark, *sources, f"{tmp_path}/work")
    assert Counter((r.topic, r.partition, r.offset, r.sample_partition, r.sample_offset) for r in found.collect()) == wanted and len(wanted) > 50
    late = error_load.too_late(spark, f"{tmp_path}/work")[1]
    assert late.count() == sum(s.late for s in sampled) > 0


def test_a_busy_server_is_compared_within_cells_of_time(spark):
    """Made-up errors and samples of one server over ten hours, some exactly at the limit."""
    start = 1_709_510_400_000
    error_at = [start + i * 97_000 for i in range(370)]
    sample_at = [t + d for t in error_at[::9] for d in (-300_001, -300_000, 0, 300_000, 300_001)]
    seen = datetime(2024, 3, 4, tzinfo=timezone.utc)
    failed = spark.createDataFrame([("web", 0, i, "192.0.2.1", ms, "500", "200", seen, False) for i, ms in enumerate(error_at)], error_load.ERROR)
    sampled = spark.createDataFrame([("cpu", 0, i, "192.0.2.1", ms, "user", "0", 1.5, seen, False) for i, ms in enumerate(sample_at)], error_load.SAMPLE)
    pairs = error_load.matched(failed, sampled)
    wanted = Counter((i, j) for i, a in enumerate(error_at) for j, b in enumerate(sample_at) if abs(a - b) <= error_load.WITHIN_MS)
    assert Counter((r.offset, r.sample_offset) for r in pairs.collect()) == wanted
    assert "e_server_ip = s_server_ip) AND (e_cell = s_cell" in re.sub(r"#\d+L?", "", pairs._jdf.queryExecution().optimizedPlan().toString())


def test_failed_requests_are_picked_before_their_times_are_read(spark, small):
    status = F.col("httpstatus").startswith("5") | F.col("upstream_httpstatus").startswith("5")
    columns = ["server_ip", "reqendtime", "httpstatus", "upstream_httpstatus"]
    feeds = ("b2b_log_records", b2b_layouts, logs.b2b_requests), ("ott_log_records", ott_layouts, logs.ott_requests)
    for table, layouts, requests in feeds:
        records = read_records(spark, small, table)
        found = logs.failed_requests(records, layouts.request_layouts(), columns, ["arrival"])
        wanted = requests(records, extra=["arrival"]).where(status).select(found.columns)
        assert Counter(found.collect()) == Counter(wanted.collect()) and wanted.count() > 10
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        picked = next(i for i, line in enumerate(plan) if "Filter" in line and "StartsWith" in line)
        assert any("gettimestamp" in line for line in plan[:picked]) and not any("gettimestamp" in line for line in plan[picked:])
