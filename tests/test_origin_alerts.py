"""Origin alerts against plain Python, whole and batch by batch with restarts."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from edgestat.plans import logs
from edgestat.sources.tables import read_records
from edgestat.streaming import origin_alerts
from edgestat.streaming.feed import Feed


def by_hand(requests, clock, failures, quiet):
    """Alerts by going through each domain's requests in order."""
    found, per = Counter(), defaultdict(list)
    for r in requests:
        per[r.reqdomain].append(((r.arrival, r.topic, r.partition, r.offset), (r.upstream_httpstatus or "").startswith("5"), r.server_ip))
    for domain, rows in per.items():
        run = []
        for at, failed, server in [*sorted(rows), ((None,), None, None)]:
            if run and (at[0] is None or not failed or at[0] - run[-1][0] > quiet):
                end = run[-1][0] + quiet
                closed = (at[0], "recovered") if at[0] is not None and at[0] <= end else (end, "quiet") if at[0] is not None or end <= clock else (None, None)
                if len(run) >= failures:
                    found[domain, run[failures - 1][0], *closed, len(run), len({s for _, s in run})] += 1
                run = []
            if failed:
                run.append((at[0], server))
    return found


def test_alerts_equal_the_log_read_in_order_over_restarts(spark, data_dir, tmp_path):
    records = read_records(spark, f"{data_dir}/sf0.01", "b2b_log_records").where("topic <> 'cdn_b2b_hy'")
    hour = F.date_format("timestamp", "yyyyMMddHH")
    feed, out, states = Feed(records, hour, str(tmp_path)), None, []
    quiet = 3_600_000
    for part in feed.parts():  # one run per broker hour, each going on from the last
        feed.release(part)
        out = origin_alerts.run_alert_stream(spark, feed.stream(), f"{tmp_path}/work", 2, quiet).persist()
        states.append(out.where("closed_at is null").count())
    clock = records.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    wanted = by_hand(logs.b2b_requests(records, extra=["arrival"]).collect(), clock, 2, quiet)
    ms = lambda c: F.unix_millis(c).alias(c)
    found = Counter(tuple(r) for r in out.select("reqdomain", ms("opened_at"), ms("closed_at"), "cause", "errors", "servers").collect())
    assert found == wanted and sum(wanted.values()) > 20 and max(states) > 0
    assert {key[3] for key in wanted} >= {"recovered", "quiet"}
