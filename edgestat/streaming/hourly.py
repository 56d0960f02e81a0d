"""Jobs run hour by hour against lasting stores, as a scheduler runs them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions.times import format_hour
from edgestat.plans import reports
from edgestat.sinks.files import publish_report
from edgestat.sinks.kpi_store import KpiStore
from edgestat.streaming import kpi_stream, landing
from edgestat.streaming.feed import Feed

COMPACT_EVERY = 4
RUN_LOG = "arrival_hour STRING, records BIGINT, run_keys BIGINT, new_keys BIGINT, store_keys BIGINT, store_total BIGINT, store_bytes DOUBLE"


def kpi_runs(spark: SparkSession, spec: kpi_stream.KpiStreamSpec, records: DataFrame, seed: DataFrame, work: str) -> DataFrame:
    """Run the KPI stream once per arrival hour against one store and log what
    each run added. Each run goes on from the checkpoint and store that the one
    before left; the store is compacted every ``COMPACT_EVERY`` runs."""
    store = KpiStore(spark, f"{work}/store", spec.kpi_schema, spec.keys)
    store.seed(seed)
    size = lambda: store.read().agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("sum_filesize"), F.lit(0.0))).first()
    counts = records.groupBy(format_hour(F.unix_millis("timestamp"), sep="-")).count()
    arrived = {row[0]: row[1] for row in counts.collect()}
    feed = Feed(records, format_hour(F.unix_millis("timestamp"), sep="-"), f"{work}/feed")
    log, keys, batch = [], size()[0], -1
    for number, hour in enumerate(feed.parts(), 1):
        feed.release(hour)
        kpi_stream.start_kpi_stream(spark, spec, feed.stream(), work).awaitTermination()
        added = store.deltas_after(batch)
        run_keys, last = added.select(*spec.keys).distinct().count(), added.agg(F.max("batch")).first()[0]
        batch = batch if last is None else last
        after = size()
        log.append((" ".join(hour.rsplit("-", 1)), arrived[hour], run_keys, after[0] - keys, *after))
        keys = after[0]
        if number % COMPACT_EVERY == 0:
            store.compact()
    return spark.createDataFrame(log, RUN_LOG)


def land_and_report(spark: SparkSession, records: DataFrame, domains: DataFrame, servers: DataFrame, runs: list[int], work: str) -> DataFrame:
    """At each time of ``runs`` (epoch ms, ascending), land the web records that
    arrived since the run before and report from all facts landed so far.
    Returns the history of reports."""
    due: Callable[[int], F.Column] = lambda i: F.unix_millis("timestamp") <= F.lit(runs[i])
    run = F.lit(None).cast("string")
    for i in reversed(range(len(runs))):
        run = F.when(due(i), F.lit(f"{i:04d}")).otherwise(run)
    feed = Feed(records, run, f"{work}/feed")
    waiting = set(feed.parts())
    history = []
    for i, now in enumerate(runs):
        if f"{i:04d}" in waiting:
            feed.release(f"{i:04d}")
        facts = landing.run_landing_stream(spark, feed.stream(), f"{work}/facts", landing.b2b_landing_writer, schemas.B2B_FACT)
        report = reports.b2b_snapshot_report(facts, domains, servers, now)
        history.append(publish_report(spark, report, f"{work}/history", f"{work}/latest"))
    return spark.read.schema(history[0].schema).parquet(f"{work}/history").select(*history[0].columns)
