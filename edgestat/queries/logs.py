"""Log parsing, proration and five-minute KPI jobs over the record tables.

Every function takes ``(spark, root)``; ``root`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat.functions.times import format_hour
from edgestat.operators import b2b_layouts, kpi, ott_layouts, prorate
from edgestat.plans import logs
from edgestat.sources.tables import B2B_RECORDS, OTT_RECORDS, read_records


def _b2b(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, B2B_RECORDS)


def _ott(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, root, OTT_RECORDS)


# --------------------------------------------------------------- web requests and facts


def b2b_fh_requests(spark: SparkSession, root: str) -> DataFrame:
    """FH web log records as typed requests; rule-breaking lines rejected."""
    return logs.b2b_requests(_b2b(spark, root), [b2b_layouts.fh_requests()])


def b2b_hy_requests(spark: SparkSession, root: str) -> DataFrame:
    """HY web log records (UTC times) as typed requests."""
    return logs.b2b_requests(_b2b(spark, root), [b2b_layouts.hy_requests()])


def b2b_zte_requests(spark: SparkSession, root: str) -> DataFrame:
    """ZTE access-log records as typed requests, logged time = request end."""
    return logs.b2b_requests(_b2b(spark, root), [b2b_layouts.zte_requests()])


def b2b_fh_facts(spark: SparkSession, root: str) -> DataFrame:
    """FH web records as landed facts with city, rates, flags and hits."""
    return logs.b2b_facts(_b2b(spark, root), [b2b_layouts.fh_facts()])


def b2b_hy_facts(spark: SparkSession, root: str) -> DataFrame:
    """HY web records as landed facts."""
    return logs.b2b_facts(_b2b(spark, root), [b2b_layouts.hy_facts()])


def b2b_zte_facts(spark: SparkSession, root: str) -> DataFrame:
    """ZTE web records as landed facts: logged time = request start, only
    ``.com`` and ``.cn`` domains."""
    return logs.b2b_facts(_b2b(spark, root), [b2b_layouts.zte_facts()])


# --------------------------------------------------------------- video requests and facts


def ott_fh_requests(spark: SparkSession, root: str) -> DataFrame:
    """FH direct video records as typed requests with a decoded view type."""
    return logs.ott_requests(_ott(spark, root), [ott_layouts.fh_requests()])


def ott_hw_requests(spark: SparkSession, root: str) -> DataFrame:
    """HW direct video records (UTC times) as typed requests."""
    return logs.ott_requests(_ott(spark, root), [ott_layouts.hw_requests()])


def ott_zte_requests(spark: SparkSession, root: str) -> DataFrame:
    """ZTE direct video records as typed requests; bad measures become 0."""
    return logs.ott_requests(_ott(spark, root), [ott_layouts.zte_requests()])


def ott_fh_hdp_facts(spark: SparkSession, root: str) -> DataFrame:
    """FH progressive-download records (KiB, seconds) as video facts."""
    return logs.ott_facts(_ott(spark, root), [ott_layouts.fh_hdp_facts()])


def ott_fh_hls_facts(spark: SparkSession, root: str) -> DataFrame:
    """FH segmented-stream records (KiB, seconds) as video facts."""
    return logs.ott_facts(_ott(spark, root), [ott_layouts.fh_hls_facts()])


def ott_fh_error_facts(spark: SparkSession, root: str) -> DataFrame:
    """FH error records as zero-length server-error facts."""
    return logs.ott_facts(_ott(spark, root), [ott_layouts.fh_error_facts()])


def ott_hw_facts(spark: SparkSession, root: str) -> DataFrame:
    """HW access records as video facts; view type from the URL."""
    return logs.ott_facts(_ott(spark, root), [ott_layouts.hw_facts()])


def ott_zte_facts(spark: SparkSession, root: str) -> DataFrame:
    """ZTE access records as video facts after shape checks."""
    return logs.ott_facts(_ott(spark, root), [ott_layouts.zte_facts()])


# --------------------------------------------------------------- slices and bucket KPIs


def b2b_slices(spark: SparkSession, root: str) -> DataFrame:
    """Each web request's bytes shared across its five-minute buckets."""
    return logs.b2b_slices(_b2b(spark, root))


def ott_slices(spark: SparkSession, root: str) -> DataFrame:
    """Each direct video request's bytes shared across its buckets."""
    return logs.ott_slices(_ott(spark, root))


def b2b_bucket_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute web KPIs per bucket, server, domain and vendor."""
    return kpi.b2b_bucket_kpi(logs.b2b_slices(_b2b(spark, root)))


def ott_bucket_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute video KPIs per bucket, server, vendor and view type."""
    return kpi.ott_bucket_kpi(logs.ott_slices(_ott(spark, root)))


def b2b_kpi_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    """Partial web KPIs per broker arrival hour, as a latest-batch table holds
    them when batches are cut by arrival; summing over arrival hours gives
    the bucket KPIs."""
    slices = logs.b2b_slices(_b2b(spark, root), extra=["arrival"])
    slices = slices.withColumn("arrival_hour", format_hour(F.col("arrival")))
    return kpi.b2b_bucket_kpi(slices, extra_keys=["arrival_hour"])


def b2b_overlong_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted web requests longer than a day, which proration leaves out."""
    return prorate.overlong(logs.b2b_requests(_b2b(spark, root)))

