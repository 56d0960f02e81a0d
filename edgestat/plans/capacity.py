"""Capacity planning and billing: traffic per place, and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.operators.prorate import BUCKET_MS
from edgestat.plans.traffic import domain_p95_bandwidth

BLANK = " \t\n\r\f\x0b"
# From the finest level to the whole; each adds up over what it leaves out.
PLACES = ["region", "busi_grpname", "server_ip"]
LEVELS = {"server": 3, "group": 2, "region": 1, "all": 0}


def _per_level(rows: DataFrame, measure, extra: tuple[str, ...] = ()) -> DataFrame:
    """``measure`` for every level in one pass. Spark's grouping id tells a region
    that is null in the data from one that the level leaves out."""
    sets = [[*PLACES[:depth], *extra] for depth in LEVELS.values()]
    by_id = {(1 << len(PLACES) - depth) - 1 << len(extra): name for name, depth in LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in by_id.items() for x in pair]), F.col("set").cast("int"))
    return rows.groupingSets(sets, *PLACES, *extra).agg(F.grouping_id().alias("set"), measure).withColumn("level", level).drop("set")


def capacity_report(slices: DataFrame, servers: DataFrame) -> DataFrame:
    """Servers, bytes and peak five-minute bandwidth per server, group, region and in all.

    A server that the inventory lists at two places counts at both; one that it
    doesn't know has no place. Slices are summed per server and bucket first.
    """
    per = slices.groupBy("server_ip", "timestamp").agg(F.sum("filesize").alias("bytes"))
    placed = per.join(servers.select("region", "busi_grpname", F.col("busi_ipv4").alias("server_ip")), "server_ip", "left")
    buckets = _per_level(placed, F.sum("bytes").alias("bytes"), ("timestamp",))
    totals = buckets.groupBy("level", *PLACES).agg(F.sum("bytes").alias("bytes"), (F.max("bytes") * (8 / (BUCKET_MS / 1000) / 1e6)).alias("peak_mbps"))
    counts = _per_level(totals.where("level = 'server'").select(*PLACES), F.count_distinct("server_ip").alias("servers"))
    same = F.lit(True)
    for c in ("level", *PLACES):
        same &= totals[c].eqNullSafe(counts[c])
    return totals.join(counts, same).select(totals["level"], *[totals[c] for c in PLACES], "servers", "bytes", "peak_mbps")


def _domain(name: str):
    """A domain without port, case and surrounding blanks."""
    return F.lower(F.btrim(F.substring_index(name, ":", 1), F.lit(BLANK)))


def customers(domains: DataFrame) -> DataFrame:
    """``domain`` to ``busi_name``: the customer if the table names exactly one for
    it, else null with the ``reason``."""
    named = domains.groupBy(_domain("domain").alias("domain")).agg(F.min("busi_name").alias("first"), F.max("busi_name").alias("last"))
    reason = F.when(F.col("first").isNull(), "no customer name").when(F.col("first") != F.col("last"), "several customers")
    return named.select("domain", F.when(reason.isNull(), F.col("first")).alias("busi_name"), reason.alias("reason"))


def billed(slices: DataFrame, domains: DataFrame, first_ms: int, count: int) -> DataFrame:
    """Slices of the period's ``count`` buckets, summed per domain and bucket, with their customer."""
    period = slices.where(F.col("timestamp").between(first_ms, first_ms + (count - 1) * BUCKET_MS))
    per = period.groupBy(_domain("reqdomain").alias("domain"), "timestamp").agg(F.sum("filesize").alias("filesize"))
    found = per.join(customers(domains), "domain", "left")
    return found.withColumn("reason", F.when(F.col("busi_name").isNull(), F.coalesce("reason", F.lit("unknown domain"))))


def bills(traffic: DataFrame, first_ms: int, count: int) -> DataFrame:
    """Per customer the domains, the bytes and the bandwidth to bill, from
    :func:`billed` traffic. What belongs to nobody is one row with a null name."""
    totals = traffic.groupBy("busi_name").agg(F.count_distinct("domain").alias("domains"), F.sum("filesize").alias("bytes"))
    rates = domain_p95_bandwidth(traffic.withColumnRenamed("busi_name", "reqdomain"), first_ms, count)
    return totals.join(rates, totals["busi_name"].eqNullSafe(rates["reqdomain"])).select("busi_name", "domains", "bytes", "p95_mbps", "peak_mbps")


def unbilled(traffic: DataFrame) -> DataFrame:
    """Domains without a customer: their bytes and why nobody is billed."""
    return traffic.where("busi_name is null").groupBy("domain", "reason").agg(F.sum("filesize").alias("bytes"))
