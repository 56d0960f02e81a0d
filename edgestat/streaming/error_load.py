"""Failing requests matched with CPU samples of their server, as streams.

Two streams read the logs and the metrics once and keep the failing requests and
the samples, with those that came too late set apart. A third joins what
they land. It forgets a row when broker time has moved so far that no partner
can arrive any more. All three write with Spark's file sink, so each row comes
out exactly once, also after a restart from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgestat.operators import b2b_layouts, ott_layouts
from edgestat.operators.normalize import RECORD_KEYS
from edgestat.plans import logs, metrics

WITHIN_MS = 300_000
# As wide as the span of an error's partners, so that span always touches two cells.
CELL_MS = 2 * WITHIN_MS
LATE_MS = 3 * 3_600_000
# How far a clock may run ahead of the broker's for its rows to be matched for sure.
AHEAD_MS = 3_600_000
# How far one input may be out of the order of broker time. Longer keeps more state.
DISORDER = "12 hours"

ERROR = "topic STRING, partition INT, offset BIGINT, server_ip STRING, reqendtime BIGINT, httpstatus STRING, upstream_httpstatus STRING, seen TIMESTAMP, late BOOLEAN"
SAMPLE = "topic STRING, partition INT, offset BIGINT, server_ip STRING, cpu_time_stamp BIGINT, mode STRING, cpu STRING, value DOUBLE, seen TIMESTAMP, late BOOLEAN"
PAIR = (
    "topic STRING, partition INT, offset BIGINT, sample_topic STRING, sample_partition INT, sample_offset BIGINT, server_ip STRING, reqendtime BIGINT, "
    "httpstatus STRING, upstream_httpstatus STRING, cpu_time_stamp BIGINT, mode STRING, cpu STRING, value DOUBLE"
)


def _columns(ddl: str) -> list[str]:
    return [f.name for f in T.StructType.fromDDL(ddl)]


def errors(web: DataFrame, video: DataFrame) -> DataFrame:
    """Requests that the server or its origin answered with a 5xx status."""
    shared = ["server_ip", "reqendtime", "httpstatus", "upstream_httpstatus"]
    feeds = (web, b2b_layouts.request_layouts()), (video, ott_layouts.request_layouts())
    parts = [logs.failed_requests(records, layouts, shared, extra=["arrival"]) for records, layouts in feeds]
    late = F.col("arrival") - F.col("reqendtime") > LATE_MS
    return parts[0].union(parts[1]).withColumns({"seen": F.timestamp_millis("arrival"), "late": F.coalesce(late, F.lit(False))}).select(*_columns(ERROR))


def samples(records: DataFrame) -> DataFrame:
    """CPU samples with their broker time."""
    late = F.unix_millis("timestamp") - F.col("cpu_time_stamp") > LATE_MS
    return metrics.cpu_samples(records, extra=["timestamp"]).withColumns({"seen": F.col("timestamp"), "late": F.coalesce(late, F.lit(False))}).select(*_columns(SAMPLE))


def matched(failed: DataFrame, sampled: DataFrame) -> DataFrame:
    """Pairs of one server at most ``WITHIN_MS`` apart. Rows in time arrive within
    ``LATE_MS`` of their time, which bounds how far apart partners can arrive.

    They meet in the error's cell of time, so an error isn't compared with all samples
    kept of its server. A sample stands in the two cells that its partners can be in."""
    cell = lambda ms: F.floor(ms / CELL_MS)
    at, taken = F.col("reqendtime"), F.col("cpu_time_stamp")
    failed = failed.where("not late").drop("late").withColumn("cell", cell(at))
    sampled = sampled.where("not late").drop("late").withColumn("cell", F.explode(F.array(cell(taken - WITHIN_MS), cell(taken + WITHIN_MS))))
    e = failed.withWatermark("seen", DISORDER).select(*[F.col(c).alias(f"e_{c}") for c in failed.columns])
    s = sampled.withWatermark("seen", DISORDER).select(*[F.col(c).alias(f"s_{c}") for c in sampled.columns])
    apart = F.expr(f"INTERVAL {(LATE_MS + WITHIN_MS + AHEAD_MS) // 1000} SECONDS")
    near = F.abs(F.col("e_reqendtime") - F.col("s_cpu_time_stamp")) <= WITHIN_MS
    met = (F.col("e_server_ip") == F.col("s_server_ip")) & (F.col("e_cell") == F.col("s_cell"))
    joined = e.join(s, met & near & (F.col("s_seen") >= F.col("e_seen") - apart) & (F.col("s_seen") <= F.col("e_seen") + apart))
    own = {c: f"e_{c}" for c in failed.columns} | {f"sample_{c}": f"s_{c}" for c in RECORD_KEYS}
    return joined.select(*[F.col(own.get(c, f"s_{c}")).alias(c) for c in _columns(PAIR)])


def _land(df: DataFrame, path: str, available_now: bool, *levels: str):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{path}_checkpoint").partitionBy(*levels)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start(spark: SparkSession, web: DataFrame, video: DataFrame, metric_records: DataFrame, work: str, available_now: bool = True) -> list:
    """Start the three streams under ``work``. With ``available_now`` they take what
    is there and end."""
    found = [_land(errors(web, video), f"{work}/errors", available_now, "late"), _land(samples(metric_records), f"{work}/samples", available_now, "late")]
    if available_now:
        for query in found:
            query.awaitTermination()
    landed = [spark.readStream.schema(ddl).parquet(f"{work}/{name}") for ddl, name in ((ERROR, "errors"), (SAMPLE, "samples"))]
    return [*found, _land(matched(*landed), f"{work}/pairs", available_now)]


def run(spark: SparkSession, web: DataFrame, video: DataFrame, metric_records: DataFrame, work: str) -> DataFrame:
    """Drain the sources and return the pairs found so far."""
    for query in start(spark, web, video, metric_records, work):
        query.awaitTermination()
    return spark.read.schema(PAIR).parquet(f"{work}/pairs")


def too_late(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """The errors and the samples that came too late to be matched."""
    return tuple(spark.read.schema(ddl).parquet(f"{work}/{name}").where("late") for ddl, name in ((ERROR, "errors"), (SAMPLE, "samples")))
