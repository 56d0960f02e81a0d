"""Alerts for domains whose origin keeps failing, raised while log records arrive.

A run is a sequence of failing requests of one domain, each at most ``quiet_ms``
after the one before. It becomes an alert at its ``failures``-th request and ends
with the domain's next good request, or in silence once the broker's clock has
passed. Runs still going on are kept under the batch that left them: the next batch
goes on from there, also after a restart, and a batch run again starts from the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgestat.plans import logs
from edgestat.sinks.files import read_parts

FAILURES, QUIET_MS = 2, 600_000
# ``began`` is the run's first record; the row without a domain holds the broker's clock in ``last``.
RUN = "reqdomain STRING, began STRING, opened BIGINT, last BIGINT, errors BIGINT, servers ARRAY<STRING>"
STATE = f"{RUN}, batch BIGINT"
ALERT = f"{RUN}, closed BIGINT, cause STRING, batch BIGINT"


def follow(requests: DataFrame, going_on: DataFrame, clock: int, failures: int = FAILURES, quiet_ms: int = QUIET_MS) -> DataFrame:
    """The runs that ``requests`` (with ``arrival``) and the runs ``going_on`` make
    up, with ``closed`` and ``cause``, null while they last."""
    place = ["topic", "partition", "offset"]
    failed = F.coalesce(F.col("upstream_httpstatus").startswith("5"), F.lit(False))
    new = requests.select(
        "reqdomain", F.concat_ws(":", *place).alias("began"), F.lit(None).cast("long").alias("opened"), F.col("arrival").alias("last"),
        failed.cast("long").alias("errors"), F.array("server_ip").alias("servers"), F.struct(F.lit(1).alias("new"), "arrival", *place).alias("at"),
    )
    none = F.struct(F.lit(0).alias("new"), F.col("last").alias("arrival"), F.lit("").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    rows = new.union(going_on.where("reqdomain is not null").select("*", none.alias("at")))
    order = Window.partitionBy("reqdomain").orderBy("at")
    goes_on = (F.lag("errors").over(order) > 0) & (F.col("last") - F.lag("last").over(order) <= quiet_ms)
    runs = rows.withColumns({"next": F.lead("last").over(order), "first": F.when(goes_on, 0).otherwise(1)}).withColumn("run", F.sum("first").over(order)).where("errors > 0")
    so_far = F.sum("errors").over(Window.partitionBy("reqdomain", "run").orderBy("at"))
    runs = runs.withColumn("opened", F.when(so_far >= failures, F.coalesce("opened", "last")))
    found = runs.groupBy("reqdomain", "run").agg(
        F.min_by("began", "at").alias("began"), F.min_by("opened", F.when(F.col("opened").isNotNull(), F.col("at"))).alias("opened"), F.max_by("last", "at").alias("last"),
        F.sum("errors").alias("errors"), F.array_distinct(F.flatten(F.collect_set("servers"))).alias("servers"), F.max_by("next", "at").alias("next"),
    )
    silent = F.col("last") + quiet_ms
    recovered = F.col("next") <= silent
    over = F.col("next").isNotNull() | (silent <= clock)
    return found.withColumns({"closed": F.when(recovered, F.col("next")).when(over, silent), "cause": F.when(recovered, "recovered").when(over, "quiet")}).drop("run", "next")


def run_alert_stream(spark: SparkSession, source: DataFrame, work: str, failures: int = FAILURES, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Drain ``source`` (a streaming table of web log records) and read the alert log."""

    def save(df: DataFrame, name: str, batch_id: int) -> None:
        out = df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy("batch").parquet(f"{work}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        past = read_parts(spark, f"{work}/runs", STATE).where(F.col("batch") < batch_id)
        before = past.where(F.col("batch") == (past.agg(F.max("batch")).first()[0] or 0)).drop("batch")
        times = [before.where("reqdomain is null").agg(F.max("last")).first()[0], batch.agg(F.max(F.unix_millis("timestamp"))).first()[0]]
        clock = max((t for t in times if t is not None), default=None)
        if clock is None:
            return
        runs = follow(logs.b2b_requests(batch, extra=["arrival"]), before, clock, failures, quiet_ms).persist()
        try:
            save(runs.where("opened is not null").select(*[c.split()[0] for c in ALERT.split(", ")[:-1]]), "alerts", batch_id)
            now = spark.createDataFrame([(None, None, None, clock, 0, [])], RUN)
            save(runs.where("closed is null").select(*now.columns).union(now), "runs", batch_id)
        finally:
            runs.unpersist()

    source.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return alert_log(spark, work)


def alert_log(spark: SparkSession, work: str) -> DataFrame:
    """Every alert as it last stood. An open one is there from the batch that raised it."""
    latest = read_parts(spark, f"{work}/alerts", ALERT).groupBy("reqdomain", "began").agg(F.max_by(F.struct("opened", "closed", "cause", "errors", "servers"), "batch").alias("a"))
    return latest.select(
        "reqdomain", F.timestamp_millis("a.opened").alias("opened_at"), F.timestamp_millis("a.closed").alias("closed_at"), "a.cause", "a.errors", F.size("a.servers").cast("long").alias("servers")
    )
