"""Prove that an additive KPI sink is replay-safe.

A clean stream drains all records into one store. A second stream gets them
hour by hour, as the broker received them, and delivers every batch to the
sink twice; midway its last commit is removed, as if the driver had died after
the sink wrote but before the batch was committed, so that the restart from the
checkpoint delivers it once more. Both stores must agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat.functions.times import format_hour
from edgestat.sinks.kpi_store import KpiStore
from edgestat.streaming import kpi_stream
from edgestat.streaming.feed import Feed, record_files

# Relative tolerance for sums of doubles added in a different order.
REL_TOL = 1e-9


def _remove_last_commit(spark: SparkSession, checkpoint: str) -> None:
    """Delete the newest commit marker this run's stream wrote, so the
    restart re-delivers that batch."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = commits.getFileSystem(conf)
    ids = [int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
    if ids:
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{max(ids)}"), False)


def differences(a: DataFrame, b: DataFrame, keys, measures) -> DataFrame:
    """Keys present in only one store, or whose measures differ beyond the
    tolerance, with the first differing column (``missing`` for a key)."""
    left = a.select(*keys, *[F.col(m).alias(f"a__{m}") for m in measures], F.lit(1).alias("__a"))
    right = b.select(*keys, *[F.col(m).alias(f"b__{m}") for m in measures], F.lit(1).alias("__b"))
    j = left.join(right, list(keys), "full_outer")
    expr = F.when(F.col("__a").isNull() | F.col("__b").isNull(), F.lit("missing"))
    for m in measures:
        x, y = F.col(f"a__{m}").try_cast("double"), F.col(f"b__{m}").try_cast("double")
        if m == "format_timestamp":
            expr = expr.when(~F.col(f"a__{m}").eqNullSafe(F.col(f"b__{m}")), F.lit(m))
            continue
        differ = F.abs(x - y) > F.lit(REL_TOL) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0))
        expr = expr.when(~x.eqNullSafe(y) & F.coalesce(differ, F.lit(True)), F.lit(m))
    return j.select(*keys, expr.alias("column_name")).where(F.col("column_name").isNotNull())


def replayed_and_clean(
    spark: SparkSession, spec: kpi_stream.KpiStreamSpec, records: DataFrame, seed: DataFrame, work: str, make_writer=kpi_stream.kpi_batch_writer
) -> tuple[DataFrame, DataFrame]:
    """The stores that the replayed and the clean run end with. ``make_writer``
    builds the sink under test."""
    feed = Feed(records, format_hour(F.unix_millis(F.col("timestamp")), sep="-"), f"{work}/feed")
    clean = kpi_stream.run_kpi_stream(spark, spec, record_files(spark, feed.held), f"{work}/clean", seed)

    replay = f"{work}/replayed"
    store = KpiStore(spark, f"{replay}/store", spec.kpi_schema, spec.keys)
    store.seed(seed)
    once = make_writer(spec, store, f"{replay}/latest", f"{replay}/quarantine")

    def twice(batch: DataFrame, batch_id: int) -> None:
        once(batch, batch_id)
        once(batch, batch_id)

    hours = feed.parts()
    for i, hour in enumerate(hours):
        feed.release(hour)
        kpi_stream.start_kpi_stream(spark, spec, feed.stream(), replay, writer=twice).awaitTermination()
        if i == len(hours) // 2:
            _remove_last_commit(spark, f"{replay}/checkpoint")
    if hours:
        kpi_stream.start_kpi_stream(spark, spec, feed.stream(), replay, writer=twice).awaitTermination()
    return store.read(), clean


def measures(spec: kpi_stream.KpiStreamSpec) -> list[str]:
    return [f.name for f in spec.kpi_schema if f.name not in spec.keys]


def replay_check(spark: SparkSession, records: DataFrame, seed: DataFrame, work: str, spec: kpi_stream.KpiStreamSpec = kpi_stream.B2B, **options) -> DataFrame:
    """Every key on which the two stores differ, with its first differing column."""
    replayed, clean = replayed_and_clean(spark, spec, records, seed, work, **options)
    return differences(clean, replayed, list(spec.keys), measures(spec))


def replay_summary(spark: SparkSession, records: DataFrame, seed: DataFrame, work: str, spec: kpi_stream.KpiStreamSpec, by: list[str], **options) -> DataFrame:
    """Per value of the key columns ``by``: keys, requests and bytes in the
    replayed store, and how many keys differ. The differing keys are written to
    ``work/differences``."""
    replayed, clean = replayed_and_clean(spark, spec, records, seed, work, **options)
    path = f"{work}/differences"
    found = differences(clean, replayed, list(spec.keys), measures(spec))
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    held = replayed.select(*by, F.lit(1).alias("key"), "total", "sum_filesize", F.lit(0).alias("differs"))
    rows = held.unionByName(found.select(*by, F.lit(0).alias("key"), F.lit(0).alias("total"), F.lit(0.0).alias("sum_filesize"), F.lit(1).alias("differs")))
    total = lambda name: F.sum(name).cast("bigint")
    return rows.groupBy(*by).agg(total("key").alias("store_keys"), total("total").alias("total"), F.sum("sum_filesize").alias("sum_filesize"), total("differs").alias("differing_keys"))
