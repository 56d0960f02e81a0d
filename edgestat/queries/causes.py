"""Jobs that look for the causes of slow and failed requests.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgestat.plans import causes, landed, logs, metrics, traffic
from edgestat.sources.tables import B2B_LANDED, B2B_RECORDS, CPU_RECORDS, OTT_RECORDS, read_records, read_table


def request_cpu_load(spark: SparkSession, root: str) -> DataFrame:
    """Every web and video request with the CPU load of its server when it started."""
    web, video = logs.b2b_requests(read_records(spark, root, B2B_RECORDS)), logs.ott_requests(read_records(spark, root, OTT_RECORDS))
    rates = metrics.counter_rates(metrics.cpu_samples(read_records(spark, root, CPU_RECORDS)))
    return causes.request_load(causes.both_kinds(web, video, "reqstarttime"), rates)


def b2b_incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """The cities that each origin incident hit, with failed and saved requests."""
    incidents = traffic.origin_incidents(logs.b2b_slices(read_records(spark, root, B2B_RECORDS)))
    return causes.incident_impact(incidents, landed.rehomed(read_table(spark, root, B2B_LANDED)))
