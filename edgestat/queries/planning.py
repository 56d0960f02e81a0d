"""Jobs for capacity planning, service levels, billing and repair.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.operators import kpi
from edgestat.operators.quantiles import exact_quantiles
from edgestat.plans import capacity, health, logs, metrics, traffic
from edgestat.session import new_work_dir
from edgestat.sinks.kpi_store import KpiStore
from edgestat.sinks.reach_store import ReachStore
from edgestat.sources.tables import B2B_KPI_STATE, B2B_RECORDS, BUSI_DOMAIN, BUSI_SERVER, CPU_RECORDS, OTT_RECORDS, read_records, read_table

GRID_FIRST_MS, GRID_BUCKETS = 1_709_510_400_000, 48
REPAIR_FROM_MS, REPAIR_TO_MS = 1_709_514_000_000, 1_709_517_600_000
HOURS = [f"2024-03-04 {hour:02d}" for hour in range(8, 12)]
PERCENTILES = {"p50": 500, "p95": 950, "p99": 990, "p999": 999}


def server_capacity_report(spark: SparkSession, root: str) -> DataFrame:
    """Web and video traffic and its peak per server, group, region and in all."""
    web, video = logs.b2b_slices(read_records(spark, root, B2B_RECORDS)), logs.ott_slices(read_records(spark, root, OTT_RECORDS))
    columns = ["server_ip", "timestamp", "filesize"]
    return capacity.capacity_report(web.select(*columns).union(video.select(*columns)), read_table(spark, root, BUSI_SERVER))


def b2b_vendor_latency_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact first-byte percentiles per vendor."""
    return exact_quantiles(logs.b2b_requests(read_records(spark, root, B2B_RECORDS)), "vendor", "firsttime", PERCENTILES).withColumnRenamed("n", "requests")


def b2b_domain_reach(spark: SparkSession, root: str) -> DataFrame:
    """Servers per domain in every run of whole hours, read from hourly summaries
    that the job writes first."""
    store = ReachStore(spark, new_work_dir(spark, "b2b_domain_reach"))
    store.add(logs.b2b_requests(read_records(spark, root, B2B_RECORDS)), 0)
    return store.reach((first, last) for first in HOURS for last in HOURS if first <= last)


def b2b_billing_run(spark: SparkSession, root: str) -> DataFrame:
    """The bandwidth to bill each customer for, redelivered records counted once.
    The domains that nobody pays for are listed beside it, with the reason."""
    records, work = read_records(spark, root, B2B_RECORDS), new_work_dir(spark, "b2b_billing_run")
    once = records.join(traffic.surplus_deliveries(records).select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    capacity.billed(logs.b2b_slices(once), read_table(spark, root, BUSI_DOMAIN), GRID_FIRST_MS, GRID_BUCKETS).write.parquet(f"{work}/traffic")
    found = spark.read.parquet(f"{work}/traffic")
    capacity.unbilled(found).write.parquet(f"{work}/unbilled")
    return capacity.bills(found, GRID_FIRST_MS, GRID_BUCKETS)


def log_shipping_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a server was up but none of its log lines lies."""
    web, video = read_records(spark, root, B2B_RECORDS), read_records(spark, root, OTT_RECORDS)
    line = lambda df, end: df.select("server_ip", F.col(end).alias("time"))
    lines = line(logs.b2b_requests(web), "reqendtime").union(line(logs.ott_requests(video), "reqendtime")).union(line(logs.ott_facts(video), "endtime"))
    return health.shipping_gaps(metrics.cpu_samples(read_records(spark, root, CPU_RECORDS)), lines)


def b2b_kpi_restate(spark: SparkSession, root: str, lo: int = REPAIR_FROM_MS, hi: int = REPAIR_TO_MS) -> DataFrame:
    """The web KPI store with the buckets from ``lo`` to ``hi`` counted anew."""
    store = KpiStore(spark, new_work_dir(spark, "b2b_kpi_restate"), schemas.B2B_KPI, schemas.B2B_KPI_KEYS)
    store.seed(read_table(spark, root, B2B_KPI_STATE))
    inside = F.col("timestamp").between(lo, hi - 1)
    store.restate(kpi.b2b_bucket_kpi(logs.b2b_slices(read_records(spark, root, B2B_RECORDS)).where(inside)), lo, hi)
    return store.read()
