"""Streaming jobs, CPU metrics and analyses.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
Streams read the record tables under ``root`` as a file stream (the
offline stand-in for a Kafka subscription), keep their stores and
checkpoints in a fresh folder of the session's checkpoint root, and return
what their sink holds once the stream has drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgestat import schemas
from edgestat.operators import b2b_layouts, kpi, normalize, ott_layouts
from edgestat.plans import analytics, logs, metrics
from edgestat.session import new_work_dir
from edgestat.sinks.files import read_parts, read_quarantine, write_hourly, write_quarantine
from edgestat.sources.tables import (
    BUSI_DOMAIN,
    BUSI_SERVER,
    B2B_KPI_STATE,
    B2B_RECORDS,
    CPU_RECORDS,
    OTT_KPI_STATE,
    OTT_RECORDS,
    read_log_files,
    read_record_stream,
    read_records,
    read_table,
)
from edgestat.streaming import error_load, hourly, kpi_stream, landing, origin_alerts, side_jobs, spells
from edgestat.streaming.replay_check import replay_check, replay_summary

GRID_FIRST_MS = 1_709_510_400_000
GRID_BUCKETS = 48
FIRST_RUN_MS, RUN_EVERY_MS, RUNS = 1_709_514_000_000, 3_600_000, 9


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_record_stream(spark, root, table)


def b2b_kpi_stream(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: five-minute web KPIs from the three web feeds merged
    additively into the KPI store, replay- and restart-safe."""
    work = new_work_dir(spark, "b2b_kpi_stream")
    source = _stream(spark, root, B2B_RECORDS)
    return kpi_stream.run_kpi_stream(spark, kpi_stream.B2B, source, work, seed=read_table(spark, root, B2B_KPI_STATE))


def b2b_kpi_once_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same store, with each log record counted once although the topics
    deliver some of them again."""
    work = new_work_dir(spark, "b2b_kpi_once_stream")
    source = _stream(spark, root, B2B_RECORDS)
    return kpi_stream.run_kpi_stream(spark, kpi_stream.B2B, source, work, seed=read_table(spark, root, B2B_KPI_STATE), once=True)


def ott_kpi_stream(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute video KPIs from the three direct feeds merged into the
    video KPI store."""
    work = new_work_dir(spark, "ott_kpi_stream")
    source = _stream(spark, root, OTT_RECORDS)
    return kpi_stream.run_kpi_stream(spark, kpi_stream.OTT, source, work, seed=read_table(spark, root, OTT_KPI_STATE))


def b2b_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Web records landed as hourly Parquet facts per vendor, exactly once."""
    work = new_work_dir(spark, "b2b_landing_stream")
    out = landing.run_landing_stream(spark, _stream(spark, root, B2B_RECORDS), work, landing.b2b_landing_writer, schemas.B2B_FACT)
    return out.select("topic", "partition", "offset", *schemas.names(schemas.B2B_FACT), "hour")


def ott_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The five video landing feeds landed as hourly Parquet facts."""
    work = new_work_dir(spark, "ott_landing_stream")
    out = landing.run_landing_stream(spark, _stream(spark, root, OTT_RECORDS), work, landing.ott_landing_writer, schemas.OTT_FACT)
    return out.select("topic", "partition", "offset", *schemas.names(schemas.OTT_FACT), "hour")


def ott_fh_quarantine_stream(spark: SparkSession, root: str) -> DataFrame:
    """FH direct video lines failing validation, captured verbatim."""
    work = new_work_dir(spark, "ott_fh_quarantine_stream")
    writer = side_jobs.quarantine_writer(lambda: [ott_layouts.fh_requests()], [ott_layouts.FH_TOPIC], f"{work}/quarantine")
    side_jobs.run_side_stream(_stream(spark, root, OTT_RECORDS), writer, f"{work}/checkpoint")
    return read_quarantine(spark, f"{work}/quarantine")


def cpu_metrics_index(spark: SparkSession, root: str) -> DataFrame:
    """CPU-seconds samples streamed into search-index bulk files, one
    document per sample; returns the documents read back."""
    work = new_work_dir(spark, "cpu_metrics_index")
    side_jobs.run_side_stream(_stream(spark, root, CPU_RECORDS), side_jobs.index_writer(f"{work}/index"), f"{work}/checkpoint")
    return side_jobs.read_index(spark, f"{work}/index")


def kpi_stream_replay_check(spark: SparkSession, root: str) -> DataFrame:
    """Store keys where a run with every batch delivered twice and a restart
    differs from a clean run (empty when the sink is replay-safe)."""
    work = new_work_dir(spark, "kpi_stream_replay_check")
    return replay_check(spark, read_records(spark, root, B2B_RECORDS), read_table(spark, root, B2B_KPI_STATE), work)


def ott_kpi_replay_check(spark: SparkSession, root: str) -> DataFrame:
    """The same proof for the video KPI store, summed up per vendor and view type."""
    work = new_work_dir(spark, "ott_kpi_replay_check")
    return replay_summary(spark, read_records(spark, root, OTT_RECORDS), read_table(spark, root, OTT_KPI_STATE), work, kpi_stream.OTT, ["vendor", "viewtype"])


def b2b_kpi_hourly_runs(spark: SparkSession, root: str) -> DataFrame:
    """The web KPI job run per arrival hour against one store, with what each run added."""
    work = new_work_dir(spark, "b2b_kpi_hourly_runs")
    return hourly.kpi_runs(spark, kpi_stream.B2B, read_records(spark, root, B2B_RECORDS), read_table(spark, root, B2B_KPI_STATE), work)


def b2b_land_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Nine hourly runs that land new web logs and report from all facts so far."""
    runs = [FIRST_RUN_MS + i * RUN_EVERY_MS for i in range(RUNS)]
    dimensions = read_table(spark, root, BUSI_DOMAIN), read_table(spark, root, BUSI_SERVER)
    return hourly.land_and_report(spark, read_records(spark, root, B2B_RECORDS), *dimensions, runs, new_work_dir(spark, "b2b_land_and_report"))


def b2b_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Web facts landed anew from text archives of log records, which the job
    writes first; rejected lines are quarantined."""
    work = new_work_dir(spark, "b2b_archive_backfill")
    records = read_records(spark, root, B2B_RECORDS, b2b_layouts.TOPICS).where("value is not null")
    records.select("value", "topic").write.partitionBy("topic").text(f"{work}/archive")
    parsed = logs.parsed(read_log_files(spark, f"{work}/archive"), b2b_layouts.fact_layouts()).persist()
    write_quarantine(normalize.rejected(parsed), f"{work}/quarantine")
    facts = normalize.accepted(parsed, schemas.B2B_FACT, keys=False)
    write_hourly(facts.withColumn("hour", logs.event_hour("reqstarttime", "reqendtime")), f"{work}/facts")
    parsed.unpersist()
    names = [*schemas.names(schemas.B2B_FACT), "hour"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.B2B_FACT if f.name != "vendor")
    return read_parts(spark, f"{work}/facts", f"{columns}, vendor STRING, hour STRING").select(*names)


def server_error_cpu_stream(spark: SparkSession, root: str) -> DataFrame:
    """Failing requests beside the CPU samples of their server within five
    minutes, matched while both arrive."""
    sources = [_stream(spark, root, table) for table in (B2B_RECORDS, OTT_RECORDS, CPU_RECORDS)]
    return error_load.run(spark, *sources, new_work_dir(spark, "server_error_cpu_stream"))


def b2b_activity_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each server was active for each domain, kept while log records arrive."""
    return spells.run_spell_stream(spark, _stream(spark, root, B2B_RECORDS), new_work_dir(spark, "b2b_activity_spells"))


def b2b_origin_alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of domains whose origin failed repeatedly, raised and closed while log records arrive."""
    return origin_alerts.run_alert_stream(spark, _stream(spark, root, B2B_RECORDS), new_work_dir(spark, "b2b_origin_alert_log"))


def cpu_samples(spark: SparkSession, root: str) -> DataFrame:
    """CPU-seconds counter samples with flattened labels."""
    return metrics.cpu_samples(read_records(spark, root, CPU_RECORDS))


def cpu_counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second CPU time rates per core and mode, allowing for resets."""
    return metrics.counter_rates(metrics.cpu_samples(read_records(spark, root, CPU_RECORDS)))


def server_busy_vs_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Each server's CPU busy share beside its delivered bandwidth per
    five-minute bucket."""
    rates = metrics.counter_rates(metrics.cpu_samples(read_records(spark, root, CPU_RECORDS)))
    return metrics.busy_vs_traffic(
        rates, logs.b2b_slices(read_records(spark, root, B2B_RECORDS)), logs.ott_slices(read_records(spark, root, OTT_RECORDS))
    )


def b2b_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate first-byte time quantiles per domain and hour."""
    return analytics.latency_quantiles(logs.b2b_requests(read_records(spark, root, B2B_RECORDS)))


def b2b_heavy_hitter_domains_approx(spark: SparkSession, root: str) -> DataFrame:
    """Domains taking at least one percent of each hour's web requests."""
    return analytics.heavy_hitter_domains(logs.b2b_requests(read_records(spark, root, B2B_RECORDS)))


def bandwidth_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's delivered bytes forecast for the hour after the period."""
    bucket_kpi = kpi.b2b_bucket_kpi(logs.b2b_slices(read_records(spark, root, B2B_RECORDS)))
    return analytics.bandwidth_forecast(bucket_kpi, GRID_FIRST_MS, GRID_BUCKETS)


def server_load_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Servers grouped by the shape of their five-minute traffic profile."""
    web = logs.b2b_slices(read_records(spark, root, B2B_RECORDS)).select("server_ip", "timestamp", "filesize")
    video = logs.ott_slices(read_records(spark, root, OTT_RECORDS)).select("server_ip", "timestamp", "filesize")
    profiles = analytics.traffic_profiles(web.unionByName(video), GRID_FIRST_MS, GRID_BUCKETS)
    return analytics.server_load_clusters(profiles)

