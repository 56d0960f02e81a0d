"""Feed health and data quality: quarantine, acceptance counts, lateness,
redelivery, dimension coverage and path reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.functions.times import floor_to, format_hour
from edgestat.operators import b2b_layouts, normalize, ott_layouts
from edgestat.operators.prorate import BUCKET_MS
from edgestat.plans.logs import event_hour

LATE_AFTER_MS = 600_000
HOUR_MS = 3_600_000


def topic_layouts() -> list[normalize.Layout]:
    """The parser of every log topic: KPI readings for the web feeds and the
    direct video feeds, landing readings for the video landing feeds."""
    return [*b2b_layouts.request_layouts(), *ott_layouts.request_layouts(), *ott_layouts.fact_layouts()]


def checked(records: DataFrame, layouts: list[normalize.Layout] | None = None) -> DataFrame:
    """Every record with the reason its topic's parser rejects it (null when
    accepted); types are not built, only the rules run."""
    return normalize.parse(records, layouts or topic_layouts(), with_columns=False)


def quarantine(records: DataFrame, layouts: list[normalize.Layout] | None = None) -> DataFrame:
    """Records their layout rejects, verbatim, with the first failed rule."""
    return normalize.rejected(checked(records, layouts))


def acceptance_summary(records: DataFrame, layouts: list[normalize.Layout] | None = None) -> DataFrame:
    """Records, accepted, rejected and distinct non-null values per topic.

    Distinct values are counted in two aggregation steps (per topic and
    value, then per topic), which Spark plans with map-side combining.
    """
    c = checked(records, layouts)
    per_value = c.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("ok")
    )
    return per_value.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum("ok").cast("bigint").alias("accepted"),
        (F.sum("n") - F.sum("ok")).cast("bigint").alias("rejected"),
        F.count(F.when(F.col("value").isNotNull(), F.lit(1))).cast("bigint").alias("distinct_values"),
    )


def lateness_profile(requests: DataFrame, late_after_ms: int = LATE_AFTER_MS, width_ms: int = BUCKET_MS) -> DataFrame:
    """How late records reach the broker per topic and bucket of the request
    end. Needs ``arrival`` (broker time, epoch ms) on each request."""
    done = F.greatest(F.col("reqstarttime"), F.col("reqendtime"))
    delay = F.col("arrival") - done
    return (
        requests.withColumns({"time_stamp": floor_to(done, width_ms), "__delay": delay})
        .groupBy("topic", "time_stamp")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.when(F.col("__delay") > F.lit(late_after_ms), 1).otherwise(0)).cast("bigint").alias("late_records"),
            F.max("__delay").cast("bigint").alias("max_delay_ms"),
        )
    )


def redelivered(records: DataFrame) -> DataFrame:
    """Values delivered in two or more records of a topic (at-least-once
    delivery), with the first and last broker arrival."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
        .where(F.col("copies") >= 2)
    )


def unmatched_dimensions(landed: DataFrame, domains: DataFrame, servers: DataFrame) -> DataFrame:
    """Landed domains and servers the dimensions do not know, with the
    number of landed rows carrying each. Facts are counted per key first;
    the anti-joins then see one row per key."""
    dom = landed.groupBy(F.col("reqdomain").alias("value")).agg(F.count(F.lit(1)).alias("fact_rows"))
    srv = landed.groupBy(F.col("server_ip").alias("value")).agg(F.count(F.lit(1)).alias("fact_rows"))
    known_dom = domains.select(F.col("domain").alias("value")).distinct()
    known_srv = servers.select(F.col("busi_ipv4").alias("value")).distinct()
    a = dom.join(known_dom, "value", "left_anti").select(F.lit("domain").alias("kind"), "value", "fact_rows")
    b = srv.join(known_srv, "value", "left_anti").select(F.lit("server").alias("kind"), "value", "fact_rows")
    return a.unionByName(b).withColumn("fact_rows", F.col("fact_rows").cast("bigint"))


def dimension_key_conflicts(domains: DataFrame, servers: DataFrame) -> DataFrame:
    """Dimension keys listed more than once, with how many distinct names
    (or regions) they carry."""
    def dup(df: DataFrame, key: str, val: str, label: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(val).alias("distinct_values"))
            .where(F.col("copies") >= 2)
            .select(F.lit(label).alias("dimension"), "key", F.col("copies").cast("bigint"), F.col("distinct_values").cast("bigint"))
        )

    return dup(domains, "domain", "busi_name", "domain").unionByName(dup(servers, "busi_ipv4", "region", "server"))


def landing_vs_kpi(landed: DataFrame, kpi_requests: DataFrame) -> DataFrame:
    """Rows and bytes the landing and KPI readings accept, per vendor and
    hour of ``max(start, end)``; one union and one aggregation, no join."""
    def tag(df: DataFrame, is_landed: bool) -> DataFrame:
        one = F.lit(1 if is_landed else 0)
        return df.select(
            "vendor",
            event_hour("reqstarttime", "reqendtime", " ").alias("hour"),
            one.alias("__l"),
            (F.lit(1) - one).alias("__k"),
            F.when(one == 1, F.col("filesize")).otherwise(F.lit(0.0)).alias("__lb"),
            F.when(one == 0, F.col("filesize")).otherwise(F.lit(0.0)).alias("__kb"),
        )

    both = reduce(DataFrame.unionByName, [tag(landed, True), tag(kpi_requests, False)])
    return both.groupBy("vendor", "hour").agg(
        F.sum("__l").cast("bigint").alias("landed_requests"),
        F.sum("__k").cast("bigint").alias("kpi_requests"),
        F.sum("__lb").alias("landed_bytes"),
        F.sum("__kb").alias("kpi_bytes"),
    )


def shipping_gaps(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Hours in which a server has CPU samples but no log line (``server_ip``,
    ``time``), with the time of its last line before. Windows see one row per
    server and hour."""
    hour = lambda c: floor_to(F.col(c), HOUR_MS).alias("hour")
    up = samples.groupBy("server_ip", hour("cpu_time_stamp")).agg(F.count("*").alias("samples"), F.lit(None).cast("long").alias("last"))
    logged = lines.groupBy("server_ip", hour("time")).agg(F.lit(None).cast("long").alias("samples"), F.max("time").alias("last"))
    hours = up.union(logged).groupBy("server_ip", "hour").agg(F.max("samples").alias("samples"), F.max("last").alias("last"))
    before = Window.partitionBy("server_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    found = hours.withColumn("last_log_time", F.max("last").over(before)).where("server_ip is not null and samples is not null and last is null")
    return found.select("server_ip", format_hour(F.col("hour")).alias("hour"), "samples", "last_log_time")
