"""Traffic analyses over slices, requests, KPI stores and landed facts.

Aggregations run before any join or window, so windows only ever see one
row per (domain, bucket) or (hour, domain): their partitions are bounded by
the number of buckets in the period or of domains in an hour, not by the
number of requests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.functions.text import contains
from edgestat.functions.times import format_hour
from edgestat.operators.dimensions import join_business, join_region
from edgestat.operators.prorate import BUCKET_MS


def _mbps(bytes_col: F.Column, width_ms: int = BUCKET_MS) -> F.Column:
    return bytes_col * F.lit(8.0) / F.lit(width_ms / 1000.0) / F.lit(1_000_000.0)


def domain_hourly_traffic(slices: DataFrame) -> DataFrame:
    """Hourly delivered, origin, hit and download bytes per domain; a request
    counts in the hour of its first slice. Needs a ``first_slice`` flag."""
    return (
        slices.withColumn("hour", format_hour(F.col("timestamp")))
        .groupBy("hour", "reqdomain")
        .agg(
            F.sum("filesize").alias("bytes"),
            F.sum("upstream_filesize").alias("origin_bytes"),
            F.sum("hit_filesize").alias("hit_bytes"),
            F.sum("download_filesize").alias("download_bytes"),
            F.sum("first_slice").cast("bigint").alias("requests"),
        )
    )


def region_bandwidth(slices: DataFrame, servers: DataFrame) -> DataFrame:
    """Five-minute bandwidth per server region. Slices are summed per bucket
    and server before the join, so the join sees one row per pair."""
    per_server = slices.groupBy("timestamp", "server_ip").agg(
        F.sum("filesize").alias("bytes"), F.count(F.lit(1)).alias("active")
    )
    joined = join_region(per_server, servers, region_as="region")
    return (
        joined.groupBy(F.col("timestamp").alias("time_stamp"), "region")
        .agg(F.sum("bytes").alias("bytes"), F.sum("active").cast("bigint").alias("active"))
        .withColumn("mbps", _mbps(F.col("bytes")))
        .select("time_stamp", "region", "bytes", "mbps", "active")
    )


def cache_hit_by_domain(requests: DataFrame) -> DataFrame:
    """Hourly request and byte cache-hit ratios per domain (hour of end)."""
    hit = contains(F.col("reqhitstatus"), "HIT")
    agg = (
        requests.withColumn("hour", format_hour(F.col("reqendtime")))
        .groupBy("hour", "reqdomain")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("hit_requests"),
            F.sum("filesize").alias("bytes"),
            F.sum(F.when(hit, F.col("filesize")).otherwise(F.lit(0.0))).alias("hit_bytes"),
        )
    )
    return agg.withColumns(
        {
            "request_hit_ratio": F.col("hit_requests") / F.col("requests"),
            "byte_hit_ratio": F.try_divide(F.col("hit_bytes"), F.nullif(F.col("bytes"), F.lit(0.0))),
        }
    )


def error_rate_by_domain(flagged_requests: DataFrame) -> DataFrame:
    """Hourly edge and origin error rates per domain and vendor."""
    agg = (
        flagged_requests.withColumn("hour", format_hour(F.col("reqendtime")))
        .groupBy("hour", "reqdomain", "vendor")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("httpstatus_4xx").cast("bigint").alias("edge_4xx"),
            F.sum("httpstatus_5xx").cast("bigint").alias("edge_5xx"),
            F.sum("upstream_4xx").cast("bigint").alias("origin_4xx"),
            F.sum("upstream_5xx").cast("bigint").alias("origin_5xx"),
        )
    )
    return agg.withColumn("error_rate", (F.col("edge_4xx") + F.col("edge_5xx")) / F.col("requests"))


def top_domains_by_bytes(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with most bytes in each hour; ties by domain name.
    The window sees one row per (hour, domain)."""
    w = Window.partitionBy("hour").orderBy(F.col("bytes").desc(), F.col("reqdomain").asc())
    ranked = hourly.select("hour", "reqdomain", "bytes").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "reqdomain", "bytes")


def bucket_bytes(slices: DataFrame, keys: list[str], first_ms: int, count: int, width_ms: int = BUCKET_MS) -> DataFrame:
    """Bytes per ``keys`` and bucket for buckets of the grid only."""
    last = first_ms + (count - 1) * width_ms
    grid = slices.where(F.col("timestamp").between(first_ms, last))
    return grid.groupBy(*keys, F.col("timestamp").alias("time_stamp")).agg(F.sum("filesize").alias("bytes"))


def domain_p95_bandwidth(slices: DataFrame, first_ms: int, count: int, quantile: float = 0.95, width_ms: int = BUCKET_MS) -> DataFrame:
    """Ninety-fifth-percentile five-minute bandwidth per domain over a grid of
    ``count`` buckets, buckets without traffic counting as 0.

    With ``count`` values sorted ascending the percentile sits at 1-based
    position ``ceil(q * count)``, i.e. rank ``count - pos + 1`` from the top.
    Only buckets with traffic are stored; a rank beyond them is a zero.
    """
    per_bucket = bucket_bytes(slices, ["reqdomain"], first_ms, count, width_ms).withColumn("mbps", _mbps(F.col("bytes")))
    top_rank = count - math.ceil(quantile * count) + 1
    w = Window.partitionBy("reqdomain").orderBy(F.col("mbps").desc(), F.col("time_stamp").asc())
    ranked = per_bucket.withColumn("r", F.row_number().over(w))
    agg = ranked.groupBy("reqdomain").agg(
        F.max(F.when(F.col("r") == top_rank, F.col("mbps"))).alias("p95_mbps"),
        F.max("mbps").alias("peak_mbps"),
        F.min(F.when(F.col("r") == 1, F.col("time_stamp"))).alias("__top_ts"),
        F.count(F.lit(1)).alias("__n"),
    )
    peak = F.greatest(F.col("peak_mbps"), F.lit(0.0))
    # If the peak is 0 and some grid bucket has no row, the earliest zero
    # bucket is the grid's first bucket or an earlier one than any row.
    zero_peak_ts = F.lit(first_ms)
    return agg.select(
        "reqdomain",
        F.coalesce(F.col("p95_mbps"), F.lit(0.0)).alias("p95_mbps"),
        peak.alias("peak_mbps"),
        F.when((F.col("peak_mbps") > 0) | (F.col("__n") >= count), F.col("__top_ts")).otherwise(zero_peak_ts).alias("peak_time_stamp"),
    )


def traffic_anomalies(kpi: DataFrame, first_ms: int, count: int, lookback: int = 12, factor: float = 3.0, width_ms: int = BUCKET_MS) -> DataFrame:
    """Buckets whose domain bytes exceed ``factor`` times the median of the
    ``lookback`` preceding grid buckets (missing buckets count as 0).

    Each domain has at most ``count`` rows, so the range window holds at most
    ``lookback`` values per row.
    """
    last = first_ms + (count - 1) * width_ms
    per = (
        kpi.where(F.col("time_stamp").between(first_ms, last))
        .groupBy("reqdomain", "time_stamp")
        .agg(F.sum("sum_filesize").alias("bytes"))
    )
    w = Window.partitionBy("reqdomain").orderBy("time_stamp").rangeBetween(-lookback * width_ms, -1)
    prev = per.withColumn("__prev", F.collect_list("bytes").over(w))
    zeros = F.array_repeat(F.lit(0.0), F.lit(lookback) - F.size("__prev"))
    window_vals = F.array_sort(F.concat(F.col("__prev"), zeros))
    mid = lookback // 2
    median = (
        (F.get(window_vals, mid - 1) + F.get(window_vals, mid)) / F.lit(2.0) if lookback % 2 == 0 else F.get(window_vals, mid)
    )
    eligible = F.col("time_stamp") >= F.lit(first_ms + lookback * width_ms)
    flagged = prev.withColumn("baseline", median).where(
        eligible & (F.col("bytes") > F.lit(factor) * F.col("baseline")) & (F.col("bytes") > 0)
    )
    return flagged.select("reqdomain", "time_stamp", "bytes", "baseline")


def business_traffic(slices: DataFrame, domains: DataFrame) -> DataFrame:
    """Hourly delivered bytes per customer business; domains are summed per
    hour before the join, and a domain listed under two names counts for
    each."""
    per_domain = slices.withColumn("hour", format_hour(F.col("timestamp"))).groupBy("hour", "reqdomain").agg(
        F.sum("filesize").alias("bytes")
    )
    joined = join_business(per_domain, domains)
    return joined.groupBy("hour", "busi_name").agg(
        F.sum("bytes").alias("bytes"), F.countDistinct("reqdomain").cast("bigint").alias("domains")
    )


def viewtype_share(slices: DataFrame) -> DataFrame:
    """Hourly share of video bytes by view type."""
    per = slices.withColumn("hour", format_hour(F.col("timestamp"))).groupBy("hour", "viewtype").agg(
        F.sum("filesize").alias("bytes")
    )
    total = F.sum("bytes").over(Window.partitionBy("hour"))
    return per.withColumn("share", F.try_divide(F.col("bytes"), F.nullif(total, F.lit(0.0))))


def status_mix_hourly(facts: DataFrame) -> DataFrame:
    """Hourly status-class mix per video vendor (hour of end)."""
    agg = (
        facts.withColumn("hour", format_hour(F.col("endtime")))
        .groupBy("hour", "vendor")
        .agg(
            F.sum("total").cast("bigint").alias("requests"),
            F.sum("httpstatus_2xx").cast("bigint").alias("s2xx"),
            F.sum("httpstatus_3xx").cast("bigint").alias("s3xx"),
            F.sum("httpstatus_4xx").cast("bigint").alias("s4xx"),
            F.sum("httpstatus_5xx").cast("bigint").alias("s5xx"),
            F.sum("upstatus_5xx").cast("bigint").alias("origin_5xx"),
        )
    )
    return agg.withColumn("error_ratio", F.try_divide((F.col("s4xx") + F.col("s5xx")).cast("double"), F.col("requests").cast("double")))


def kpi_store_hourly_rollup(store: DataFrame) -> DataFrame:
    """Roll the five-minute web KPI store up to hours per domain."""
    agg = (
        store.withColumn("hour", format_hour(F.col("time_stamp")))
        .groupBy("hour", "reqdomain")
        .agg(
            F.sum("sum_filesize").alias("bytes"),
            F.sum("sum_upstream_filesize").alias("origin_bytes"),
            F.sum("sum_hitfilesize").alias("hit_bytes"),
            F.sum("httpstatus_4xx_count").cast("bigint").alias("errors_4xx"),
            F.sum("httpstatus_5xx_count").cast("bigint").alias("errors_5xx"),
            F.sum("sum_firsttime").alias("__ft"),
            F.sum("total").alias("__total"),
        )
    )
    return agg.withColumn("avg_firsttime", F.try_divide(F.col("__ft"), F.nullif(F.col("__total"), F.lit(0)).cast("double"))).drop(
        "__ft", "__total"
    )


def origin_incidents(slices: DataFrame, min_share: float = 0.1, width_ms: int = BUCKET_MS) -> DataFrame:
    """Longest runs of buckets in which at least ``min_share`` of a domain's
    slices have an origin error, with the requests they touched.

    ``slices`` carry their request's key (topic, partition, offset). Windows see
    one row per domain and bucket; requests are joined to the incidents after.
    """
    share = F.avg("upstream_5xx").alias("share")
    bad = slices.groupBy("reqdomain", "timestamp").agg(share).where(F.col("share") >= min_share)
    number = F.row_number().over(Window.partitionBy("reqdomain").orderBy("timestamp"))
    runs = bad.withColumn("start", F.col("timestamp") - number * F.lit(width_ms))
    whole = Window.partitionBy("reqdomain", "start")
    runs = runs.select(
        "reqdomain", "timestamp", F.min("timestamp").over(whole).alias("start_time"),
        (F.max("timestamp").over(whole) + width_ms).alias("end_time"), F.max("share").over(whole).alias("worst_share"),
    )
    key = ["reqdomain", "start_time", "end_time", "worst_share"]
    requests = slices.join(runs, ["reqdomain", "timestamp"]).groupBy(*key, "topic", "partition", "offset").agg(
        F.max("upstream_5xx").alias("origin"), F.max("httpstatus_5xx").alias("client"), F.first("server_ip").alias("server_ip")
    )
    count = lambda c: c.cast("bigint")
    return requests.groupBy(*key).agg(
        count(F.count("*")).alias("requests"), count(F.sum("origin")).alias("origin_errors"), count(F.sum("client")).alias("client_errors"),
        F.count_distinct(F.when(F.col("origin") == 1, F.col("server_ip"))).alias("servers"),
    ).select("reqdomain", "start_time", "end_time", "requests", "origin_errors", "client_errors", "servers", "worst_share")


def group_balance(traffic: DataFrame, servers: DataFrame) -> DataFrame:
    """How evenly each server group shares its bytes per bucket; ``traffic`` has
    slices with ``server_ip``, ``timestamp`` and ``filesize``."""
    members = servers.select("busi_grpname", F.col("busi_ipv4").alias("server_ip")).where("busi_grpname is not null and server_ip is not null").distinct()
    sizes = members.groupBy("busi_grpname").agg(F.count("*").alias("members"))
    per = traffic.groupBy("server_ip", F.col("timestamp").alias("time_stamp")).agg(F.sum("filesize").alias("bytes"))
    busiest = F.min(F.struct((-F.col("bytes")).alias("less"), "server_ip")).alias("busiest")
    groups = per.join(members, "server_ip").groupBy("busi_grpname", "time_stamp").agg(F.count("*").alias("active"), F.sum("bytes").alias("bytes"), busiest)
    top = -F.col("busiest.less")
    return groups.join(sizes, "busi_grpname").select(
        "busi_grpname", "time_stamp", "members", (F.col("members") - F.col("active")).alias("idle"), "bytes",
        F.col("busiest.server_ip").alias("busiest_server"), top.alias("busiest_bytes"),
        F.when(F.col("bytes") != 0, top / (F.col("bytes") / F.col("members"))).alias("peak_to_mean"),
    )


def surplus_deliveries(records: DataFrame) -> DataFrame:
    """Records whose topic and value were delivered before; the first delivery
    is the one with the smallest partition and offset. Values are compared by
    their text, but only their hashes and places are sorted."""
    digest = F.sha2("value", 256)
    keyed = records.where("value is not null").select("topic", "partition", "offset", digest.alias("digest"))
    firsts = keyed.groupBy("topic", "digest").agg(F.min(F.struct("partition", "offset")).alias("first"), F.count("*").alias("n")).where("n > 1")
    surplus = keyed.join(firsts, ["topic", "digest"]).where(F.struct("partition", "offset") != F.col("first")).select("topic", "partition", "offset")
    return records.join(surplus.distinct(), ["topic", "partition", "offset"], "left_semi")
