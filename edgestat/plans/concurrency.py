"""Requests in flight: per-server peaks and per-minute timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.plans.reports import instants_covered

# Width of the chunks the running sum is split into (one hour of seconds).
CHUNK_MS = 3_600_000


def running_total(deltas: DataFrame, key: str, t: str = "t", delta: str = "delta", chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Running sum of ``delta`` over ``t`` per ``key``, computed in two levels
    so no window partition grows with the data: totals per (key, chunk) give
    each chunk's starting offset, and the window inside a chunk sees at most
    one row per distinct ``t`` in it."""
    per_t = deltas.groupBy(key, t).agg(F.sum(delta).alias(delta))
    per_t = per_t.withColumn("__chunk", F.floor(F.col(t) / F.lit(chunk_ms)))
    chunk_totals = per_t.groupBy(key, "__chunk").agg(F.sum(delta).alias("__chunk_sum"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.withColumn("__offset", F.coalesce(F.sum("__chunk_sum").over(before), F.lit(0))).drop("__chunk_sum")
    inside = Window.partitionBy(key, "__chunk").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    running = per_t.withColumn("__run", F.sum(delta).over(inside))
    return running.join(offsets, [key, "__chunk"]).select(key, t, (F.col("__run") + F.col("__offset")).alias("running"))


def peak_concurrency(facts: DataFrame, key: str = "server_ip", start: str = "starttime", end: str = "endtime") -> DataFrame:
    """Each key's peak number of requests in flight at whole seconds and the
    earliest second reaching it; keys whose requests contain no whole second
    get peak 0 and a null time."""
    first = (F.ceil(F.col(start) / F.lit(1000)) * F.lit(1000)).cast("long")
    last = (F.floor(F.col(end) / F.lit(1000)) * F.lit(1000)).cast("long")
    # A request without a whole second changes nothing, but keeps its key in the result.
    spans = facts.select(key, first.alias("a"), F.greatest(last + F.lit(1000), first).alias("b"))
    deltas = spans.select(key, F.explode(F.array(
        F.struct(F.col("a").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("b").alias("t"), F.lit(-1).alias("delta")),
    )).alias("e")).select(key, "e.t", "e.delta")
    peak = running_total(deltas, key).groupBy(key).agg(F.max(F.struct("running", (-F.col("t")).alias("t"))).alias("p"))
    return peak.select(key, F.col("p.running").cast("bigint").alias("peak"), F.when(F.col("p.running") > 0, -F.col("p.t")).alias("peak_at"))


def concurrency_timeline(facts: DataFrame, first_ms: int, count: int, step_ms: int = 60_000, start: str = "starttime", end: str = "endtime") -> DataFrame:
    """Requests in flight and their summed rate at each grid instant per view
    type; each request is exploded only to the instants it covers."""
    exploded = facts.withColumn("t", F.explode(instants_covered(start, end, first_ms, count, step_ms)))
    return exploded.groupBy("t", "viewtype").agg(
        F.count(F.lit(1)).cast("bigint").alias("in_flight"), F.sum("res").alias("bandwidth")
    )
