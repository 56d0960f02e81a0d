"""How many servers served a domain, from small summaries per hour.

A summary holds the number of requests and a sketch of the servers, whose size
doesn't grow with either. Summaries lie under ``hour=<h>/batch=<id>``: a late
record adds one to its own hour only, and a batch written again replaces its own.
Sketches of any hours merge, so periods are chosen when reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat.functions.times import LOCAL_OFFSET_MS, format_hour
from edgestat.sinks.files import read_parts

# 2^14 registers: a standard error of 0.8 %.
PRECISION = 14
SUMMARY = "reqdomain STRING, requests BIGINT, servers BINARY, hour STRING, batch BIGINT"


class ReachStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, requests: DataFrame, batch_id: int) -> None:
        """Summarise one batch of requests per domain and hour of their end."""
        hour = format_hour(F.col("reqendtime"), LOCAL_OFFSET_MS, "-").alias("hour")
        summary = requests.groupBy("reqdomain", hour).agg(F.count("*").alias("requests"), F.hll_sketch_agg("server_ip", PRECISION).alias("servers"))
        out = summary.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy("hour", "batch").parquet(self.root)

    def reach(self, periods: Iterable[tuple[str, str]]) -> DataFrame:
        """Requests (exact) and servers (estimated) per domain for each period, given
        by its first and last hour as ``yyyy-MM-dd HH``, both included."""
        wanted = F.broadcast(self.spark.createDataFrame(list(periods), "first_hour STRING, last_hour STRING"))
        summaries = read_parts(self.spark, self.root, SUMMARY).withColumn("hour", F.overlay("hour", F.lit(" "), 11))
        found = summaries.join(wanted, F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
        return found.groupBy("first_hour", "last_hour", "reqdomain").agg(F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("servers")).alias("servers"))
