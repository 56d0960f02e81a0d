"""KPI aggregations over slices and landed facts.

Only sums, averages and maxima occur, so Spark plans every aggregation as a
partial (map-side) and a final hash aggregate: a hot server or domain is
reduced inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions.times import format_seconds
from edgestat.operators.prorate import BUCKET_MS


def _sum(c: str, alias: str, cast: str | None = None) -> Column:
    s = F.sum(F.col(c))
    return (s.cast(cast) if cast else s).alias(alias)


B2B_MEASURES = [
    ("httpstatus_4xx", "httpstatus_4xx_count", "bigint"),
    ("httpstatus_5xx", "httpstatus_5xx_count", "bigint"),
    ("upstream_4xx", "upstream_4xx_count", "bigint"),
    ("upstream_5xx", "upstream_5xx_count", "bigint"),
    ("hit_status", "sum_hitstatus", "bigint"),
    ("filesize", "sum_filesize", "double"),
    ("count", "total", "bigint"),
    ("firsttime", "sum_firsttime", "double"),
    ("hit_filesize", "sum_hitfilesize", "double"),
    ("upstream_filesize", "sum_upstream_filesize", "double"),
    ("sendtime", "sum_sendtime", "double"),
    ("download_filesize", "sum_download_filesize", "double"),
]


def b2b_bucket_kpi(slices: DataFrame, extra_keys: Sequence[str] = (), width_ms: int = BUCKET_MS) -> DataFrame:
    """Per bucket, server, domain and vendor: error counts, hits, bytes,
    active requests and the true sum of first-byte seconds."""
    keys = [*extra_keys, F.col("timestamp").alias("time_stamp"), "server_ip", "reqdomain", "vendor"]
    agg = slices.groupBy(*keys).agg(*[_sum(src, dst, cast) for src, dst, cast in B2B_MEASURES])
    agg = agg.withColumn("format_timestamp", format_seconds(F.col("time_stamp") + F.lit(width_ms)))
    return agg.select(*extra_keys, *schemas.names(schemas.B2B_KPI))


OTT_MEASURES = [
    ("http_4xx_count", "count_4xx", "bigint"),
    ("http_5xx_count", "count_5xx", "bigint"),
    ("http_200_count", "count_200", "bigint"),
    ("http_206_count", "count_206", "bigint"),
    ("http_301_count", "count_301", "bigint"),
    ("http_302_count", "count_302", "bigint"),
    ("http_403_count", "count_403", "bigint"),
    ("http_404_count", "count_404", "bigint"),
    ("http_502_count", "count_502", "bigint"),
    ("http_503_count", "count_503", "bigint"),
    ("filesize", "sum_filesize", "double"),
    ("download_filesize", "sum_download_filesize", "double"),
    ("tscount", "sum_tscount", "bigint"),
    ("tsbadcount", "sum_tsbadcount", "bigint"),
    ("total", "total", "bigint"),
    ("firsttime", "sum_firsttime", "double"),
    ("upstream_filesize", "sum_upstream_filesize", "double"),
    ("sendtime", "sum_sendtime", "bigint"),
]


def ott_bucket_kpi(slices: DataFrame, extra_keys: Sequence[str] = (), width_ms: int = BUCKET_MS) -> DataFrame:
    """Per bucket, server, vendor and view type: status counts, bytes and
    active requests. The origin-5xx flag is not aggregated."""
    keys = [*extra_keys, F.col("timestamp").alias("time_stamp"), "server_ip", "vendor", "viewtype"]
    agg = slices.groupBy(*keys).agg(*[_sum(src, dst, cast) for src, dst, cast in OTT_MEASURES])
    agg = agg.withColumn("format_timestamp", format_seconds(F.col("time_stamp") + F.lit(width_ms)))
    return agg.select(*extra_keys, *schemas.names(schemas.OTT_KPI))


def b2b_snapshot_measures(rate_col: str = "res") -> list[Column]:
    """The web report measures over landed facts."""
    return [
        F.sum("httpstatus_4xx").cast("bigint").alias("httpstatus_4xx_count"),
        F.sum("httpstatus_5xx").cast("bigint").alias("httpstatus_5xx_count"),
        F.sum("upstream_4xx").cast("bigint").alias("upstream_4xx_count"),
        F.sum("upstream_5xx").cast("bigint").alias("upstream_5xx_count"),
        F.sum("hit_status").cast("bigint").alias("__hits"),
        F.sum("upres").alias("upstream_rate"),
        F.sum(rate_col).alias("download_rate_sum"),
        F.avg(rate_col).alias("download_rate_avg"),
        F.sum("count").cast("bigint").alias("total"),
        F.max("firsttime").alias("firsttime_max"),
        F.avg("firsttime").alias("firsttime_avg"),
        F.sum("hit_filesize").alias("__hit_bytes"),
        F.sum("filesize").alias("filesize"),
        F.sum(F.col("reqendtime") - F.col("reqstarttime")).alias("__millis"),
    ]


def with_hit_ratios(agg: DataFrame) -> DataFrame:
    """``hit_rate`` = hits / total and ``hitbyte`` = hit bytes / bytes, each
    a ratio of group sums; null when the divisor is 0."""
    return agg.withColumns(
        {
            "hit_rate": F.try_divide(F.col("__hits").cast("double"), F.nullif(F.col("total"), F.lit(0)).cast("double")),
            "hitbyte": F.try_divide(F.col("__hit_bytes"), F.nullif(F.col("filesize"), F.lit(0.0))),
        }
    )


def b2b_snapshot_kpi(facts: DataFrame, keys: Sequence[str] = ("server_ip", "reqdomain", "vendor")) -> DataFrame:
    """Web report measures per ``keys`` with hit ratios and the byte-weighted
    rate (total MiB / total seconds of whole requests)."""
    agg = facts.groupBy(*keys).agg(*b2b_snapshot_measures())
    agg = with_hit_ratios(agg)
    weighted = F.try_divide(
        F.col("filesize") / F.lit(1048576.0), F.nullif(F.col("__millis").cast("double") / F.lit(1000.0), F.lit(0.0))
    )
    return agg.withColumn("download_rate_sum_new", weighted)


def ott_snapshot_kpi(facts: DataFrame, keys: Sequence[str] = ("server_ip", "viewtype", "vendor")) -> DataFrame:
    """Video report measures: delays in seconds, bandwidth, status classes
    and requests in flight."""
    return facts.groupBy(*keys).agg(
        F.max(F.col("firsttime") / F.lit(1000.0)).alias("packet_delay"),
        F.avg(F.col("firsttime") / F.lit(1000.0)).alias("avg_packet_delay"),
        F.sum("res").alias("download_rate_sum"),
        F.sum("httpstatus_2xx").cast("bigint").alias("httpstatus_2xx_count"),
        F.sum("httpstatus_3xx").cast("bigint").alias("httpstatus_3xx_count"),
        F.sum("httpstatus_4xx").cast("bigint").alias("httpstatus_4xx_count"),
        F.sum("httpstatus_5xx").cast("bigint").alias("httpstatus_5xx_count"),
        F.sum("upstatus_5xx").cast("bigint").alias("upstatus_5xx_count"),
        F.sum("total").cast("bigint").alias("total"),
    )


def requests_per_second(facts: DataFrame) -> DataFrame:
    """Requests logged per second and server."""
    return facts.groupBy("timestamp", "server_ip").agg(F.sum("count").cast("bigint").alias("requests"))
