"""CPU metrics: sample selection, counter rates and CPU-versus-traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.functions import times
from edgestat.functions.text import NUMBER, contains, matches
from edgestat.operators.normalize import RECORD_KEYS, barrier
from edgestat.operators.prorate import BUCKET_MS

METRIC = "node_cpu_seconds_total"
SAMPLE = "name STRING, timestamp STRING, value STRING, labels STRING"
# The value token as written: quoted text or a bare JSON number.
_QUOTED_VALUE = r'"value"\s*:\s*"'
_BARE_VALUE = r'"value"\s*:\s*(-?[0-9][0-9.eE+\-]*)'


def cpu_samples(records: DataFrame, metric: str = METRIC, extra: Sequence[str] = ()) -> DataFrame:
    """CPU-seconds counter samples with their labels flattened, and the record's
    columns named in ``extra``.

    ``labels`` may be an object or a JSON-encoded string of one, so it is
    read as text and parsed again as a map. The value must be a plain
    decimal, whether quoted or a bare number (whose text is checked as
    written, since a parsed number may come back in exponent form).
    """
    # Behind a generator the parsed record is one column, not a parse per field.
    read = records.select(*RECORD_KEYS, *extra, F.col("value").alias("raw"), F.explode(F.array(F.from_json("value", SAMPLE))).alias("outer"))
    outer = F.col("outer")
    staged = barrier(
        read.select(
            *RECORD_KEYS,
            *extra,
            "raw",
            outer["name"].alias("name"),
            outer["timestamp"].alias("ts_text"),
            outer["value"].alias("value_text"),
            F.from_json(outer["labels"], "MAP<STRING, STRING>").alias("labels"),
        )
    )
    quoted = F.coalesce(F.col("raw").rlike(_QUOTED_VALUE), F.lit(False))
    token = F.when(quoted, F.col("value_text")).otherwise(F.regexp_extract(F.col("raw"), _BARE_VALUE, 1))

    def label(k: str) -> F.Column:
        return F.try_element_at(F.col("labels"), F.lit(k))

    ts = times.to_epoch_ms(F.col("ts_text"), times.ISO_SECONDS_OPT_Z)
    kept = staged.where(
        (F.col("name") == F.lit(metric)) & contains(label("instance"), "-") & matches(token, NUMBER) & ts.isNotNull()
    )
    return kept.select(
        *RECORD_KEYS,
        *extra,
        ts.alias("cpu_time_stamp"),
        ts.alias("cpu_time_stamp2"),
        label("instance").alias("instance"),
        label("dc").alias("city"),
        label("business").alias("business"),
        label("group").alias("group_name"),
        F.split_part(label("instance"), F.lit("-"), F.lit(2)).alias("server_ip"),
        label("vendor").alias("vendor"),
        label("mode").alias("mode"),
        label("cpu").alias("cpu"),
        F.col("value_text").cast("double").alias("value"),
    )


SERIES = ("instance", "cpu", "mode")


def counter_rates(samples: DataFrame) -> DataFrame:
    """Per-second rates between consecutive samples of each series
    (instance, cpu, mode); a decrease is a counter reset, so the increase
    is the new value itself. Samples at the same time are one (the larger).

    The window holds one series (one core and mode of one server), so its
    size is bounded by the sampling period, not by the data volume.
    """
    one = samples.groupBy(*SERIES, "cpu_time_stamp").agg(F.max("value").alias("value"), F.first("server_ip").alias("server_ip"))
    w = Window.partitionBy(*SERIES).orderBy("cpu_time_stamp")
    prev_v, prev_t = F.lag("value").over(w), F.lag("cpu_time_stamp").over(w)
    with_prev = one.select("*", prev_v.alias("__pv"), prev_t.alias("__pt")).where(F.col("__pt").isNotNull())
    reset = F.col("value") < F.col("__pv")
    increase = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("__pv"))
    dt = (F.col("cpu_time_stamp") - F.col("__pt")) / F.lit(1000.0)
    return with_prev.select(*SERIES, "cpu_time_stamp", "server_ip", (increase / dt).alias("rate"), reset.alias("reset"))


def busy_share(rates: DataFrame, width_ms: int = BUCKET_MS) -> DataFrame:
    """Per server and bucket, the share of CPU time not idle."""
    b = rates.withColumn("time_stamp", times.floor_to(F.col("cpu_time_stamp"), width_ms))
    agg = b.groupBy("server_ip", "time_stamp").agg(
        F.sum("rate").alias("__all"), F.sum(F.when(F.col("mode") == "idle", F.col("rate")).otherwise(F.lit(0.0))).alias("__idle")
    )
    return agg.select(
        "server_ip", "time_stamp", (F.lit(1.0) - F.try_divide(F.col("__idle"), F.nullif(F.col("__all"), F.lit(0.0)))).alias("busy_share")
    )


def busy_vs_traffic(rates: DataFrame, web_slices: DataFrame, video_slices: DataFrame, width_ms: int = BUCKET_MS) -> DataFrame:
    """Each server's CPU busy share beside its delivered bytes and bandwidth
    per bucket (web and video slices together). Both sides are aggregated
    to one row per (server, bucket) before the full outer join."""
    traffic = (
        web_slices.select("server_ip", "timestamp", "filesize")
        .unionByName(video_slices.select("server_ip", "timestamp", "filesize"))
        .groupBy("server_ip", F.col("timestamp").alias("time_stamp"))
        .agg(F.sum("filesize").alias("bytes"), F.count(F.lit(1)).alias("active_requests"))
    )
    cpu = busy_share(rates, width_ms)
    joined = cpu.join(traffic, ["server_ip", "time_stamp"], "full_outer")
    return joined.select(
        "server_ip",
        "time_stamp",
        "busy_share",
        F.coalesce(F.col("bytes"), F.lit(0.0)).alias("bytes"),
        (F.coalesce(F.col("bytes"), F.lit(0.0)) * F.lit(8.0) / F.lit(width_ms / 1000.0) / F.lit(1e6)).alias("mbps"),
        F.coalesce(F.col("active_requests"), F.lit(0)).cast("bigint").alias("active_requests"),
    )
