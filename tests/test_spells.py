"""Activity spells against plain Python, in any order and with restarts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from edgestat.plans import logs
from edgestat.sources.tables import read_records
from edgestat.streaming import spells
from edgestat.streaming.feed import Feed


def by_hand(requests, gap):
    """Spells from (server, domain, start, end, bytes), joined one by one."""
    found, per = [], defaultdict(list)
    for server, domain, start, end, size in requests:
        if abs(end - start) <= spells.LONGEST_MS:
            per[server, domain].append((min(start, end), max(start, end), size))
    for key, rows in per.items():
        own = []
        for start, end, size in sorted(rows):
            if own and start <= own[-1][1] + gap:
                own[-1] = [own[-1][0], max(own[-1][1], end), own[-1][2] + 1, own[-1][3] + size]
            else:
                own.append([start, end, 1, size])
        found += [(*key, *spell[:3], round(spell[3], 3)) for spell in own]
    return sorted(found)


def rows_of(df):
    return sorted((r.server_ip, r.reqdomain, r.start_time, r.end_time, r.requests, round(r.bytes, 3)) for r in df.collect())


def test_spells_join_over_hours_and_gaps(spark):
    rng = random.Random(4)
    rows = [("a", rng.choice("xy"), start, start + rng.choice([0, 5_000, 900_000, -40_000, 7_200_000]), 1.5) for start in rng.choices(range(0, 10**8, 50_000), k=400)]
    rows += [("b", "x", 0, 0, 1.0), ("b", "x", 600_000, 600_000, 1.0), ("b", "x", 1_200_001, 1_200_001, 1.0), ("c", "x", 0, 86_400_001, 1.0)]
    frame = spark.createDataFrame(rows, "server_ip string, reqdomain string, reqstarttime long, reqendtime long, filesize double")
    out = rows_of(spells.join_spells(spells.request_spells(frame)))
    assert out == by_hand(rows, spells.GAP_MS) and [r[2:5] for r in out if r[0] == "b"] == [(0, 600_000, 2), (1_200_001, 1_200_001, 1)]


def test_streamed_spells_equal_the_batch_in_any_order_and_over_restarts(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(spells, "COMPACT_EVERY", 2)
    records = read_records(spark, f"{data_dir}/sf0.001", "b2b_log_records")
    feed, out = Feed(records, F.pmod(F.xxhash64("offset"), F.lit(3)).cast("string"), str(tmp_path)), None
    for part in feed.parts():  # each part is a run of its own that goes on from the checkpoint
        feed.release(part)
        out = spells.run_spell_stream(spark, feed.stream(), f"{tmp_path}/work")
    requests = logs.b2b_requests(records).select("server_ip", "reqdomain", "reqstarttime", "reqendtime", "filesize").collect()
    assert rows_of(out) == by_hand(requests, spells.GAP_MS)
