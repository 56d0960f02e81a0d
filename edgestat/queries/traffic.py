"""Traffic, concurrency and feed-health jobs.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgestat.operators import kpi, prorate
from edgestat.plans import concurrency, health, logs, traffic
from edgestat.session import new_work_dir
from edgestat.sinks.files import read_quarantine, write_quarantine
from edgestat.sources.tables import (
    B2B_KPI_STATE,
    B2B_LANDED,
    B2B_RECORDS,
    BUSI_DOMAIN,
    BUSI_SERVER,
    OTT_LANDED,
    OTT_RECORDS,
    read_records,
    read_table,
)

# The five-minute grid the period-level analyses use: 48 buckets from
# 2024-03-04 08:00 at +08:00 (08:00 to 11:55).
GRID_FIRST_MS = 1_709_510_400_000
GRID_BUCKETS = 48
# The per-minute grid of the video timeline: 240 minutes from 08:00.
MINUTE_GRID_COUNT = 240


def _b2b(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, B2B_RECORDS)


def _ott(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, OTT_RECORDS)


def _all_records(spark: SparkSession, root: str) -> DataFrame:
    return _b2b(spark, root).unionByName(_ott(spark, root))


def b2b_domain_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delivered, origin, hit and download bytes per domain."""
    return traffic.domain_hourly_traffic(logs.b2b_slices(_b2b(spark, root), extra=["first_slice"]))


def b2b_region_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute web bandwidth per server region."""
    return traffic.region_bandwidth(logs.b2b_slices(_b2b(spark, root)), read_table(spark, root, BUSI_SERVER))


def b2b_cache_hit_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request and byte cache-hit ratios per domain."""
    return traffic.cache_hit_by_domain(logs.b2b_requests(_b2b(spark, root)))


def b2b_error_rate_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Hourly edge and origin error rates per domain and vendor."""
    return traffic.error_rate_by_domain(prorate.with_web_flags(logs.b2b_requests(_b2b(spark, root))))


def b2b_top_domains_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """The ten domains with most delivered bytes in each hour."""
    hourly = traffic.domain_hourly_traffic(logs.b2b_slices(_b2b(spark, root), extra=["first_slice"]))
    return traffic.top_domains_by_bytes(hourly, 10)


def b2b_domain_p95_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    """Ninety-fifth-percentile five-minute bandwidth per domain (billing)."""
    return traffic.domain_p95_bandwidth(logs.b2b_slices(_b2b(spark, root)), GRID_FIRST_MS, GRID_BUCKETS)


def b2b_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute buckets whose domain bytes jump above three times the
    median of the preceding hour."""
    bucket_kpi = kpi.b2b_bucket_kpi(logs.b2b_slices(_b2b(spark, root)))
    return traffic.traffic_anomalies(bucket_kpi, GRID_FIRST_MS, GRID_BUCKETS)


def b2b_origin_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which a domain's origin keeps failing, and the errors that
    reached clients."""
    return traffic.origin_incidents(logs.b2b_slices(_b2b(spark, root)))


def server_group_balance(spark: SparkSession, root: str) -> DataFrame:
    """How evenly each server group shares web and video traffic per bucket."""
    columns = ["server_ip", "timestamp", "filesize"]
    web = logs.b2b_slices(_b2b(spark, root)).select(*columns)
    video = logs.ott_slices(read_records(spark, root, OTT_RECORDS)).select(*columns)
    return traffic.group_balance(web.unionByName(video), read_table(spark, root, BUSI_SERVER))


def b2b_kpi_redelivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What redelivered web records added to each KPI key: the amounts to subtract."""
    surplus = logs.b2b_slices(traffic.surplus_deliveries(_b2b(spark, root)))
    return kpi.b2b_bucket_kpi(surplus).drop("format_timestamp")


def b2b_business_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delivered bytes per customer business."""
    return traffic.business_traffic(logs.b2b_slices(_b2b(spark, root)), read_table(spark, root, BUSI_DOMAIN))


def ott_viewtype_share(spark: SparkSession, root: str) -> DataFrame:
    """Hourly share of direct video bytes by view type."""
    return traffic.viewtype_share(logs.ott_slices(_ott(spark, root)))


def ott_status_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly status-class mix per video vendor from the landed facts."""
    return traffic.status_mix_hourly(read_table(spark, root, OTT_LANDED))


def kpi_store_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The accumulated five-minute web KPI store rolled up to hours."""
    return traffic.kpi_store_hourly_rollup(read_table(spark, root, B2B_KPI_STATE))


def ott_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Each video server's peak requests in flight at whole seconds."""
    return concurrency.peak_concurrency(read_table(spark, root, OTT_LANDED))


def ott_concurrency_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Video requests in flight at each minute of 08:00-11:59 per view type."""
    return concurrency.concurrency_timeline(read_table(spark, root, OTT_LANDED), GRID_FIRST_MS, MINUTE_GRID_COUNT)


def line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every log record its layout rejects, verbatim, with the reason; the
    lines are also written as text partitioned by reason."""
    work = new_work_dir(spark, "line_quarantine")
    write_quarantine(health.quarantine(_all_records(spark, root)), work)
    return read_quarantine(spark, work)


def line_acceptance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records, accepted and rejected lines and distinct values per topic."""
    return health.acceptance_summary(_all_records(spark, root))


def b2b_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late web records reach the broker per topic and end bucket."""
    return health.lateness_profile(logs.b2b_requests(_b2b(spark, root), extra=["arrival"]))


def b2b_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Web log values delivered more than once."""
    return health.redelivered(_b2b(spark, root))


def b2b_unmatched_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Landed web domains and servers the dimensions do not know."""
    return health.unmatched_dimensions(
        read_table(spark, root, B2B_LANDED), read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER)
    )


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys listed more than once."""
    return health.dimension_key_conflicts(read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER))


def landing_vs_kpi_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What the landing and KPI readings accept, per vendor and hour."""
    records = _b2b(spark, root)
    return health.landing_vs_kpi(logs.b2b_facts(records), logs.b2b_requests(records))


# ---------------------------------------------------------------- cross-check SQL
# DuckDB SQL over the input tables (as views named like the tables) that
# states what the jobs above return; the tests compare the two.

KPI_STORE_HOURLY_ROLLUP_SQL = """
SELECT strftime(make_timestamp((time_stamp + 28800000) * 1000), '%Y-%m-%d %H') AS hour, reqdomain,
       SUM(sum_filesize) AS bytes, SUM(sum_upstream_filesize) AS origin_bytes, SUM(sum_hitfilesize) AS hit_bytes,
       CAST(SUM(httpstatus_4xx_count) AS BIGINT) AS errors_4xx, CAST(SUM(httpstatus_5xx_count) AS BIGINT) AS errors_5xx,
       SUM(sum_firsttime) / NULLIF(SUM(total), 0) AS avg_firsttime
FROM b2b_kpi_state GROUP BY 1, 2
"""

STATUS_MIX_HOURLY_SQL = """
SELECT strftime(make_timestamp((endtime + 28800000) * 1000), '%Y-%m-%d %H') AS hour, vendor,
       CAST(SUM(total) AS BIGINT) AS requests, CAST(SUM(httpstatus_2xx) AS BIGINT) AS s2xx,
       CAST(SUM(httpstatus_3xx) AS BIGINT) AS s3xx, CAST(SUM(httpstatus_4xx) AS BIGINT) AS s4xx,
       CAST(SUM(httpstatus_5xx) AS BIGINT) AS s5xx, CAST(SUM(upstatus_5xx) AS BIGINT) AS origin_5xx,
       (SUM(httpstatus_4xx) + SUM(httpstatus_5xx)) / NULLIF(SUM(total), 0) AS error_ratio
FROM ott_landed_facts GROUP BY 1, 2
"""

CONCURRENCY_TIMELINE_SQL = """
WITH grid AS (SELECT 1709510400000 + k * 60000 AS t FROM range(240) r(k))
SELECT g.t, f.viewtype, CAST(COUNT(*) AS BIGINT) AS in_flight, SUM(f.res) AS bandwidth
FROM grid g JOIN ott_landed_facts f ON f.starttime <= g.t AND f.endtime >= g.t
GROUP BY g.t, f.viewtype
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'domain' AS dimension, domain AS key, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT busi_name) AS BIGINT) AS distinct_values
FROM busi_domain GROUP BY domain HAVING COUNT(*) >= 2
UNION ALL
SELECT 'server', busi_ipv4, CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT region) AS BIGINT)
FROM busi_server GROUP BY busi_ipv4 HAVING COUNT(*) >= 2
"""

UNMATCHED_DIMENSIONS_SQL = """
SELECT 'domain' AS kind, reqdomain AS value, CAST(COUNT(*) AS BIGINT) AS fact_rows
FROM b2b_landed_facts f WHERE NOT EXISTS (SELECT 1 FROM busi_domain d WHERE d.domain = f.reqdomain)
GROUP BY reqdomain
UNION ALL
SELECT 'server', server_ip, CAST(COUNT(*) AS BIGINT)
FROM b2b_landed_facts f WHERE NOT EXISTS (SELECT 1 FROM busi_server s WHERE s.busi_ipv4 = f.server_ip)
GROUP BY server_ip
"""
