"""Landing streams: parse feeds into facts and land them as hourly Parquet.

Facts are written under ``vendor=<v>/hour=<h>/batch=<id>/`` with dynamic
partition overwrite: only the partitions a batch writes are replaced, so
writing a batch again (after a restart) replaces its own files and every
accepted record is landed exactly once. Rejected lines are quarantined
with their reason; empty batches write nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgestat.operators import b2b_layouts, normalize, ott_layouts
from edgestat.plans.logs import event_hour
from edgestat.sinks.files import read_parts
from edgestat.streaming.kpi_stream import write_batch_quarantine


def land_batch(facts: DataFrame, store: str, batch_id: int) -> None:
    out = facts.withColumn("batch", F.lit(int(batch_id)).cast("long"))
    (
        out.hint("rebalance", "vendor", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("vendor", "hour", "batch")
        .parquet(store)
    )


def landing_batch_writer(
    layouts: Callable[[], list[normalize.Layout]],
    topics: Sequence[str],
    hour_of: Callable[[], F.Column],
    store: str,
    quarantine_path: str,
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        lays = layouts()
        parsed = normalize.parse(batch.where(F.col("topic").isin(*topics)), lays).persist()
        try:
            if parsed.isEmpty():
                return
            write_batch_quarantine(normalize.rejected(parsed), quarantine_path, batch_id)
            facts = normalize.accepted(parsed, lays[0].schema).withColumn("hour", hour_of())
            land_batch(facts, store, batch_id)
        finally:
            parsed.unpersist()

    return write


def b2b_landing_writer(store: str, quarantine_path: str):
    """Web facts, by vendor and the hour of ``max(start, end)``."""
    return landing_batch_writer(
        b2b_layouts.fact_layouts, b2b_layouts.TOPICS, lambda: event_hour("reqstarttime", "reqendtime"), store, quarantine_path
    )


def ott_landing_writer(store: str, quarantine_path: str):
    """Video facts of the five landing feeds, by vendor and hour of end."""
    return landing_batch_writer(
        ott_layouts.fact_layouts, ott_layouts.LANDING_TOPICS, lambda: event_hour("endtime", "endtime"), store, quarantine_path
    )


def run_landing_stream(spark: SparkSession, source: DataFrame, work: str, writer, schema) -> DataFrame:
    """Drain ``source`` into the landed store under ``work`` and read it back
    (``batch`` is a storage level, not a column of the facts)."""
    store = f"{work}/store"
    query = (
        source.writeStream.foreachBatch(writer(store, f"{work}/quarantine"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keys = T.StructType.fromDDL("topic STRING, partition INT, offset BIGINT")
    levels = T.StructType.fromDDL("vendor STRING, hour STRING, batch BIGINT")
    columns = [f for f in schema if f.name != "vendor"]
    return read_parts(spark, store, T.StructType([*keys, *columns, *levels])).drop("batch")
