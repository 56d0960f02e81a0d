"""Jobs over the landed fact stores: interval selections, reports, the
snapshot backfill, duplicates and re-homing.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
Reports and stores are written under a fresh folder of the session's
checkpoint root and read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgestat import schemas
from edgestat.operators import intervals, kpi
from edgestat.plans import landed, reports
from edgestat.session import lasting_dir, new_work_dir
from edgestat.sinks.files import publish_report
from edgestat.sources.tables import B2B_LANDED, BUSI_DOMAIN, BUSI_SERVER, OTT_LANDED, read_table, table_path

# The instant the reports of these tables are run at: 2024-03-04 11:00 at +08:00.
REPORT_NOW_MS = 1_709_521_200_000
# A probe instant and one-minute window: 2024-03-04 10:00 at +08:00.
PROBE_INSTANT_MS = 1_709_517_600_000
PROBE_WINDOW_MS = 60_000
# The backfill grid: 48 five-minute instants from 2024-03-04 08:00 at +08:00.
SERIES_FIRST_MS = 1_709_510_400_000
SERIES_COUNT = 48
VENDOR_WINDOW_SECONDS = 300


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, B2B_LANDED)


def b2b_in_flight_at(spark: SparkSession, root: str) -> DataFrame:
    """Landed web requests in flight at one instant."""
    return intervals.active_at(_landed(spark, root), PROBE_INSTANT_MS)


def b2b_overlapping_window(spark: SparkSession, root: str) -> DataFrame:
    """Landed web requests touching a closed one-minute window."""
    return intervals.overlapping(_landed(spark, root), PROBE_INSTANT_MS, PROBE_INSTANT_MS + PROBE_WINDOW_MS)


def b2b_endpoint_within(spark: SparkSession, root: str) -> DataFrame:
    """Landed web requests with an endpoint strictly inside the window."""
    return intervals.endpoint_within(_landed(spark, root), PROBE_INSTANT_MS, PROBE_INSTANT_MS + PROBE_WINDOW_MS)


def requests_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Requests logged per second and server."""
    return kpi.requests_per_second(_landed(spark, root))


def b2b_rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Landed web facts whose rate is above the cap or negative."""
    return landed.rate_outliers(_landed(spark, root))


def landed_b2b_hours(spark: SparkSession, root: str) -> DataFrame:
    """Landed web facts of all three vendors in hours 09 and 10 of 2024-03-04."""
    store = landed.read_landed(spark, table_path(root, B2B_LANDED))
    return landed.hours_of(store, ["fh", "hy", "zte"], "2024-03-04-09", "2024-03-04-10")


def landed_b2b_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Web facts landed more than once, with their number of copies."""
    return landed.duplicates(_landed(spark, root))


def landed_b2b_rehomed(spark: SparkSession, root: str) -> DataFrame:
    """The landed web facts without duplicates, rewritten by vendor and the
    hour the request ended; returns the new store read back."""
    store = new_work_dir(spark, "landed_b2b_rehomed")
    landed.write_versioned(spark, landed.rehomed(_landed(spark, root)), store, ["vendor", "event_hour"])
    out = landed.read_current(spark, store)
    return out.select(*schemas.names(schemas.B2B_FACT), "event_hour")


def b2b_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Web bandwidth and quality at the settled instant, with customer and
    region; appended to the history and reloaded into the latest table."""
    report = reports.b2b_snapshot_report(
        _landed(spark, root), read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER), REPORT_NOW_MS
    )
    work = new_work_dir(spark, "b2b_snapshot_report")
    return publish_report(spark, report, lasting_dir(spark, "b2b_snapshot_history"), f"{work}/latest")


def b2b_minute_report(spark: SparkSession, root: str) -> DataFrame:
    """Web bandwidth over the settled minute with the byte-weighted rate."""
    report = reports.b2b_minute_report(
        _landed(spark, root), read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER), REPORT_NOW_MS
    )
    return publish_report(spark, report, lasting_dir(spark, "b2b_minute_history"))


def b2b_vendor_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's web traffic per server, domain and city over the trailing
    settled five minutes, appended to the history that the vendors share."""
    facts, domains = _landed(spark, root), read_table(spark, root, BUSI_DOMAIN)
    outs = []
    for vendor in ("fh", "hy", "zte"):
        report = reports.b2b_vendor_city_report(facts, domains, vendor, REPORT_NOW_MS, VENDOR_WINDOW_SECONDS)
        outs.append(publish_report(spark, report, lasting_dir(spark, "b2b_city_history")))
    return reduce(DataFrame.unionByName, outs)


def b2b_vendor_city_report_single(spark: SparkSession, root: str, vendor: str = "fh") -> DataFrame:
    """One vendor's part of that report, appended to the history that the
    vendors share."""
    report = reports.b2b_vendor_city_report(_landed(spark, root), read_table(spark, root, BUSI_DOMAIN), vendor, REPORT_NOW_MS, VENDOR_WINDOW_SECONDS)
    return publish_report(spark, report, lasting_dir(spark, "b2b_city_history"))


def ott_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Video concurrency, delay and status mix at the settled instant."""
    report = reports.ott_snapshot_report(read_table(spark, root, OTT_LANDED), read_table(spark, root, BUSI_SERVER), REPORT_NOW_MS)
    return publish_report(spark, report, lasting_dir(spark, "ott_snapshot_history"))


def b2b_snapshot_series(spark: SparkSession, root: str) -> DataFrame:
    """The web snapshot report at every five-minute instant of 08:00-11:55."""
    return reports.b2b_snapshot_series(
        _landed(spark, root), read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER),
        SERIES_FIRST_MS, SERIES_COUNT,
    )


# ---------------------------------------------------------------- cross-check SQL
# DuckDB SQL over the input tables (as views named like the tables) that
# states what the jobs above return; the tests compare the two.

IN_FLIGHT_AT_SQL = """
SELECT * FROM b2b_landed_facts
WHERE reqstarttime <= 1709517600000 AND reqendtime >= 1709517600000
"""

OVERLAPPING_WINDOW_SQL = """
SELECT * FROM b2b_landed_facts
WHERE reqstarttime BETWEEN 1709517600000 AND 1709517660000
   OR reqendtime BETWEEN 1709517600000 AND 1709517660000
   OR (reqstarttime < 1709517600000 AND reqendtime > 1709517660000)
"""

ENDPOINT_WITHIN_SQL = """
SELECT * FROM b2b_landed_facts
WHERE (reqstarttime > 1709517600000 AND reqstarttime < 1709517660000)
   OR (reqendtime > 1709517600000 AND reqendtime < 1709517660000)
"""

REQUESTS_PER_SECOND_SQL = """
SELECT timestamp, server_ip, CAST(SUM(count) AS BIGINT) AS requests
FROM b2b_landed_facts GROUP BY timestamp, server_ip
"""

RATE_OUTLIERS_SQL = """
SELECT *, CASE WHEN res > 100000000 THEN 'over_cap' ELSE 'negative' END AS reason
FROM b2b_landed_facts WHERE res > 100000000 OR res < 0
"""

LANDED_HOURS_SQL = """
SELECT * FROM b2b_landed_facts
WHERE feed IN ('cdn_b2b_fh', 'cdn_b2b_hy', 'cdn_b2b_zte') AND hour BETWEEN '2024-03-04-09' AND '2024-03-04-10'
"""

LANDED_DUPLICATES_SQL = """
SELECT *, COUNT(*) AS copies FROM b2b_landed_facts GROUP BY ALL HAVING COUNT(*) >= 2
"""

_WEB_MEASURES_SQL = """
    CAST(SUM(httpstatus_4xx) AS BIGINT) AS httpstatus_4xx_count,
    CAST(SUM(httpstatus_5xx) AS BIGINT) AS httpstatus_5xx_count,
    CAST(SUM(upstream_4xx) AS BIGINT) AS upstream_4xx_count,
    CAST(SUM(upstream_5xx) AS BIGINT) AS upstream_5xx_count,
    SUM(hit_status) / NULLIF(SUM(count), 0) AS hit_rate,
    SUM(upres) AS upstream_rate,
    SUM(res) AS download_rate_sum,
    AVG(res) AS download_rate_avg,
    CAST(SUM(count) AS BIGINT) AS total,
    MAX(firsttime) AS firsttime_max,
    AVG(firsttime) AS firsttime_avg,
    SUM(hit_filesize) / NULLIF(SUM(filesize), 0) AS hitbyte,
    (SUM(filesize) / 1048576.0) / NULLIF(SUM(reqendtime - reqstarttime) / 1000.0, 0) AS download_rate_sum_new,
    SUM(filesize) AS filesize
"""

SNAPSHOT_REPORT_SQL = f"""
WITH agg AS (
  SELECT server_ip, reqdomain, vendor, {_WEB_MEASURES_SQL}
  FROM b2b_landed_facts
  WHERE reqstarttime <= 1709519400000 AND reqendtime >= 1709519400000 AND res <= 100000000
  GROUP BY server_ip, reqdomain, vendor
)
SELECT strftime(make_timestamp((1709521200000 + 28800000) * 1000), '%Y-%m-%d %H:%M:00') AS time_stamp,
       a.server_ip, a.reqdomain, s.region AS city, a.vendor, d.busi_name,
       httpstatus_4xx_count, httpstatus_5xx_count, upstream_4xx_count, upstream_5xx_count, hit_rate,
       upstream_rate, download_rate_sum, download_rate_avg, total, firsttime_max, firsttime_avg, hitbyte
FROM agg a
LEFT JOIN busi_domain d ON a.reqdomain = d.domain
LEFT JOIN busi_server s ON a.server_ip = s.busi_ipv4
"""

MINUTE_REPORT_SQL = f"""
WITH agg AS (
  SELECT server_ip, reqdomain, vendor, {_WEB_MEASURES_SQL}
  FROM b2b_landed_facts
  WHERE (reqstarttime BETWEEN 1709519400000 AND 1709519460000
         OR reqendtime BETWEEN 1709519400000 AND 1709519460000
         OR (reqstarttime < 1709519400000 AND reqendtime > 1709519460000))
    AND res <= 100000000
  GROUP BY server_ip, reqdomain, vendor
)
SELECT strftime(make_timestamp((1709521200000 + 28800000) * 1000), '%Y-%m-%d %H:%M:00') AS time_stamp,
       a.server_ip, a.reqdomain, s.region AS city, a.vendor, d.busi_name,
       httpstatus_4xx_count, httpstatus_5xx_count, upstream_4xx_count, upstream_5xx_count, hit_rate,
       upstream_rate, download_rate_sum, total, firsttime_max, firsttime_avg, hitbyte, download_rate_sum_new, filesize
FROM agg a
LEFT JOIN busi_domain d ON a.reqdomain = d.domain
LEFT JOIN busi_server s ON a.server_ip = s.busi_ipv4
"""

OTT_SNAPSHOT_REPORT_SQL = """
WITH agg AS (
  SELECT server_ip, viewtype, vendor,
         MAX(firsttime / 1000.0) AS packet_delay, AVG(firsttime / 1000.0) AS avg_packet_delay,
         SUM(res) AS download_rate_sum,
         CAST(SUM(httpstatus_2xx) AS BIGINT) AS httpstatus_2xx_count,
         CAST(SUM(httpstatus_3xx) AS BIGINT) AS httpstatus_3xx_count,
         CAST(SUM(httpstatus_4xx) AS BIGINT) AS httpstatus_4xx_count,
         CAST(SUM(httpstatus_5xx) AS BIGINT) AS httpstatus_5xx_count,
         CAST(SUM(upstatus_5xx) AS BIGINT) AS upstatus_5xx_count,
         CAST(SUM(total) AS BIGINT) AS total
  FROM ott_landed_facts
  WHERE starttime <= 1709519400000 AND endtime >= 1709519400000 AND firsttime <= 5000
  GROUP BY server_ip, viewtype, vendor
)
SELECT strftime(make_timestamp((1709521200000 + 28800000) * 1000), '%Y-%m-%d %H:%M') AS time_stamp,
       a.server_ip AS cache_server_ip, s.region AS city, a.vendor AS soft_factory, s.busi_grpname, a.viewtype,
       packet_delay, avg_packet_delay, download_rate_sum, httpstatus_2xx_count, httpstatus_3xx_count,
       httpstatus_4xx_count, httpstatus_5xx_count, upstatus_5xx_count, total
FROM agg a LEFT JOIN busi_server s ON a.server_ip = s.busi_ipv4
"""
