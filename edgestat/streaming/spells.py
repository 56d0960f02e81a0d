"""Spells of activity per server and domain, kept while log records arrive.

Each micro-batch adds the spells of its own requests to a store under its batch
id; reading joins spells that a later record brought together. So a record of
any lateness counts, and a batch delivered again replaces its own spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgestat.plans import logs
from edgestat.sinks.kpi_store import KpiStore

GAP_MS = 600_000
LONGEST_MS = 24 * 3_600_000
CHUNK_MS = 3_600_000
COMPACT_EVERY = 50
KEYS = ["server_ip", "reqdomain"]
SPELL = T.StructType(
    [
        T.StructField("server_ip", T.StringType()), T.StructField("reqdomain", T.StringType()), T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()), T.StructField("requests", T.LongType()), T.StructField("bytes", T.DoubleType()),
    ]
)


def _joined(spells: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Spells of equal ``keys`` that lie at most ``gap_ms`` apart, as one."""
    order = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    ended = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.col("start_time") <= ended + gap_ms, 0).otherwise(1)
    numbered = spells.withColumn("first", first).withColumn("spell", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")]
    return numbered.groupBy(*keys, "spell").agg(*sums).select(*keys, *SPELL.names[2:])


def join_spells(spells: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Spells of one server and domain that overlap or lie at most ``gap_ms`` apart,
    as one. Hours are joined by themselves first, so a busy pair is never sorted whole."""
    hours = _joined(spells.withColumn("chunk", F.floor(F.col("start_time") / CHUNK_MS)), [*KEYS, "chunk"], gap_ms)
    return _joined(hours.select(*SPELL.names), KEYS, gap_ms)


def request_spells(requests: DataFrame) -> DataFrame:
    """Every request up to a day long as a spell of its own."""
    start, end = F.least("reqstarttime", "reqendtime"), F.greatest("reqstarttime", "reqendtime")
    return requests.where(end - start <= LONGEST_MS).select(*KEYS, start.alias("start_time"), end.alias("end_time"), F.lit(1).cast("long").alias("requests"), F.col("filesize").cast("double").alias("bytes"))


class SpellStore(KpiStore):
    """Spells added by batches; reading joins them."""

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = GAP_MS):
        super().__init__(spark, root, SPELL, KEYS)
        self.gap_ms = gap_ms

    def _combined(self, union: DataFrame) -> DataFrame:
        return join_spells(union, self.gap_ms)


def run_spell_stream(spark: SparkSession, source: DataFrame, work: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Drain ``source`` (a streaming table of web log records) into the store under
    ``work`` and read all spells."""
    store = SpellStore(spark, f"{work}/store", gap_ms)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_delta(join_spells(request_spells(logs.b2b_requests(batch)), gap_ms), "spells", batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            store.compact()

    source.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return store.read()
