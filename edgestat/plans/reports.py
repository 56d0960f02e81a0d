"""Batch reports over landed facts: bandwidth, quality and concurrency.

Every report aggregates first and joins the (size-checked, broadcast)
dimensions after, so the join sees one row per group, not per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.functions.times import format_minute, floor_to
from edgestat.operators import intervals, kpi
from edgestat.operators.dimensions import join_business, join_region

SNAPSHOT_COLUMNS = [
    "time_stamp", "server_ip", "reqdomain", "city", "vendor", "busi_name", "httpstatus_4xx_count",
    "httpstatus_5xx_count", "upstream_4xx_count", "upstream_5xx_count", "hit_rate", "upstream_rate",
    "download_rate_sum", "download_rate_avg", "total", "firsttime_max", "firsttime_avg", "hitbyte",
]
MINUTE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "download_rate_avg"] + ["download_rate_sum_new", "filesize"]

# Report labels of the vendors in per-vendor reports.
VENDOR_LABELS = {"fh": "Fh", "hy": "hy", "zte": "zte"}


def _web_report(facts: DataFrame, domains: DataFrame, servers: DataFrame | None, keys: list[str]) -> DataFrame:
    agg = kpi.b2b_snapshot_kpi(facts, keys)
    out = join_business(agg, domains)
    if servers is not None:
        out = join_region(out, servers)
    return out


def b2b_snapshot_report(facts: DataFrame, domains: DataFrame, servers: DataFrame, now_ms: int, max_rate: float | None = None) -> DataFrame:
    """Web bandwidth and quality per server, domain and vendor at the settled
    instant (``now`` floored to the second minus 30 minutes)."""
    t = intervals.settled_instant(now_ms)
    kept = intervals.active_at(intervals.cap_rate(facts, max_rate), t)
    out = _web_report(kept, domains, servers, ["server_ip", "reqdomain", "vendor"])
    out = out.withColumn("time_stamp", format_minute(F.lit(now_ms)))
    return out.select(*SNAPSHOT_COLUMNS)


def b2b_minute_report(facts: DataFrame, domains: DataFrame, servers: DataFrame, now_ms: int, max_rate: float | None = None) -> DataFrame:
    """Web bandwidth over the settled minute, with the byte-weighted rate
    (total MiB over total seconds of whole requests)."""
    lo = intervals.settled_instant(now_ms)
    kept = intervals.overlapping(intervals.cap_rate(facts, max_rate), lo, lo + 60_000)
    out = _web_report(kept, domains, servers, ["server_ip", "reqdomain", "vendor"])
    out = out.withColumn("time_stamp", format_minute(F.lit(now_ms)))
    return out.select(*MINUTE_COLUMNS)


def b2b_vendor_city_report(facts: DataFrame, domains: DataFrame, vendor: str, now_ms: int, seconds: int) -> DataFrame:
    """One vendor's web traffic per server, domain and envelope city over the
    trailing window ``[now - 10 min - seconds, now - 10 min]``; no rate cap."""
    hi = now_ms - intervals.VENDOR_REPORT_DELAY_MS
    lo = hi - seconds * 1000
    kept = intervals.overlapping(facts.where(F.col("vendor") == F.lit(vendor)), lo, hi)
    out = _web_report(kept, domains, None, ["server_ip", "reqdomain", "city"])
    out = out.withColumns(
        {"vendor": F.lit(VENDOR_LABELS.get(vendor, vendor)), "time_stamp": F.timestamp_millis(F.lit(now_ms))}
    )
    return out.select(*SNAPSHOT_COLUMNS)


OTT_SNAPSHOT_COLUMNS = [
    "time_stamp", "cache_server_ip", "city", "soft_factory", "busi_grpname", "viewtype", "packet_delay",
    "avg_packet_delay", "download_rate_sum", "httpstatus_2xx_count", "httpstatus_3xx_count",
    "httpstatus_4xx_count", "httpstatus_5xx_count", "upstatus_5xx_count", "total",
]


def ott_snapshot_report(facts: DataFrame, servers: DataFrame, now_ms: int, max_first_packet_ms: float = intervals.MAX_FIRST_PACKET_MS) -> DataFrame:
    """Video concurrency, delay and status mix per server, view type and
    vendor at the settled instant."""
    t = intervals.settled_instant(now_ms)
    kept = intervals.active_at(intervals.cap_first_packet(facts, max_first_packet_ms), t, "starttime", "endtime")
    agg = kpi.ott_snapshot_kpi(kept)
    out = join_region(agg, servers, with_group=True)
    out = out.withColumns(
        {
            "time_stamp": format_minute(F.lit(now_ms), zero_seconds=False),
            "cache_server_ip": F.col("server_ip"),
            "soft_factory": F.col("vendor"),
        }
    )
    return out.select(*OTT_SNAPSHOT_COLUMNS)


def instants_covered(start: str, end: str, first: int, count: int, step: int) -> F.Column:
    """The grid instants ``first + k * step`` (``k < count``) inside
    ``[start, end]``: at most ``count`` per request, and none for a reversed
    or off-grid request."""
    last = first + (count - 1) * step
    lo = F.greatest(F.lit(first), F.col(start) + F.pmod(F.lit(first) - F.col(start), F.lit(step)))
    hi = F.least(F.lit(last), floor_to(F.col(end) - F.lit(first), step) + F.lit(first))
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(step))).otherwise(F.array().cast("array<bigint>"))


def b2b_snapshot_series(
    facts: DataFrame,
    domains: DataFrame,
    servers: DataFrame,
    first_instant: int,
    count: int,
    step_ms: int = 300_000,
    max_rate: float | None = None,
) -> DataFrame:
    """The snapshot report at every instant of a grid, in one pass: each
    request is exploded to the grid instants it is in flight at (bounded by
    the grid), then grouped by instant, server, domain and vendor."""
    capped = intervals.cap_rate(facts, max_rate)
    exploded = capped.withColumn("instant", F.explode(instants_covered("reqstarttime", "reqendtime", first_instant, count, step_ms)))
    out = _web_report(exploded, domains, servers, ["instant", "server_ip", "reqdomain", "vendor"])
    return out.select("instant", *[c for c in SNAPSHOT_COLUMNS if c != "time_stamp"])
