"""What lay behind slow and failed requests: busy servers and failing origins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.operators.normalize import RECORD_KEYS
from edgestat.operators.timejoins import latest_before, overlaps
from edgestat.plans.landed import FACT_COLUMNS


def both_kinds(web: DataFrame, video: DataFrame, *columns: str) -> DataFrame:
    """Web and video requests with ``first_byte_s``, their first-byte time in
    seconds, which video logs give in ms."""
    wanted = [*RECORD_KEYS, "server_ip", "vendor", *columns]
    return web.select(*wanted, F.col("firsttime").alias("first_byte_s")).union(video.select(*wanted, (F.col("firsttime") / 1000).alias("first_byte_s")))


def cpu_load(rates: DataFrame) -> DataFrame:
    """Busy cores per server and sample time: the rates of all modes but idle."""
    busy = rates.where("mode is not null and mode <> 'idle'")
    return busy.groupBy("server_ip", "cpu_time_stamp").agg(F.sum("rate").alias("busy_cores"))


def request_load(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Every request with the last load known of its server when it started,
    and how old that was; null where none is known."""
    joined = latest_before(requests, cpu_load(rates), "server_ip", "reqstarttime", "cpu_time_stamp")
    time = F.col("latest.cpu_time_stamp")
    return joined.select(
        *RECORD_KEYS, "server_ip", "vendor", "reqstarttime", "first_byte_s",
        time.alias("cpu_time_stamp"), (F.col("reqstarttime") - time).alias("age_ms"), F.col("latest.busy_cores").alias("busy_cores"),
    )


def incident_impact(incidents: DataFrame, facts: DataFrame) -> DataFrame:
    """Per incident and city, the requests that it hit: how many, how many failed
    or came from the cache, and their bytes. ``facts`` are distinct landed facts."""
    start, end = F.least("reqstarttime", "reqendtime"), F.greatest("reqstarttime", "reqendtime")
    spans = incidents.select("reqdomain", "start_time", "end_time")
    hit = overlaps(facts.select(*FACT_COLUMNS), spans, "reqdomain", (start, end), (F.col("start_time"), F.col("end_time") - 1))
    flag = lambda c: F.count_if(F.col(f"row.{c}") == 1)
    return hit.groupBy("span", F.btrim("row.city", F.lit(" \t")).alias("city")).agg(
        F.count("*").alias("requests"), flag("httpstatus_5xx").alias("failed"), flag("hit_status").alias("from_cache"), F.sum("row.filesize").alias("bytes")
    ).select("span.*", "city", "requests", "failed", "from_cache", "bytes")
