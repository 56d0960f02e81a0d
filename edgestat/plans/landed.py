"""Landed fact stores: reading hour ranges, finding and removing duplicate
landings, and re-homing facts by the hour their request ended."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions.times import LOCAL_OFFSET_MS, format_hour
from edgestat.operators.intervals import rate_cap
from edgestat.sinks.files import names_in

B2B_FEED_PREFIX = "cdn_b2b_"
FACT_COLUMNS = schemas.names(schemas.B2B_FACT)
POINTERS = "_versions"


def read_landed(spark: SparkSession, path: str, schema=schemas.LANDED_B2B) -> DataFrame:
    """A landed store; an absent store reads as an empty, typed table."""
    return spark.read.schema(schema).parquet(path) if names_in(spark, path) else spark.createDataFrame([], schema)


def hours_of(landed: DataFrame, vendors: Sequence[str], first_hour: str, last_hour: str, feed_prefix: str = B2B_FEED_PREFIX) -> DataFrame:
    """Rows of the chosen vendors' feeds whose hour directory lies in
    ``[first_hour, last_hour]`` (``yyyy-MM-dd-HH`` text order is time
    order). On a store partitioned by feed and hour these are partition
    filters, so missing directories are simply not read."""
    feeds = [feed_prefix + v for v in vendors]
    return landed.where(F.col("feed").isin(*feeds) & F.col("hour").between(first_hour, last_hour))


def duplicates(landed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row occurring at least twice, with ``copies``."""
    cols = list(columns or landed.columns)
    return landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).select(*cols, "copies")


def rehomed(landed: DataFrame) -> DataFrame:
    """Distinct facts (feed and hour dropped) with ``event_hour``, the hour of
    ``max(start, end)`` at +08:00."""
    distinct = landed.select(*FACT_COLUMNS).dropDuplicates()
    return distinct.withColumn(
        "event_hour", format_hour(F.greatest(F.col("reqstarttime"), F.col("reqendtime")), LOCAL_OFFSET_MS, "-")
    )


def _pointers(spark: SparkSession, store: str) -> list[str]:
    """The complete pointers of a versioned store, oldest first."""
    folder = f"{store.rstrip('/')}/{POINTERS}"
    return [f"{folder}/{name}" for name in names_in(spark, folder) if "_SUCCESS" in names_in(spark, f"{folder}/{name}")]


def write_versioned(spark: SparkSession, df: DataFrame, store: str, partition_cols: Sequence[str]) -> str:
    """Write ``df`` as a new version of ``store``, then switch readers to it by one
    more numbered pointer. No pointer is ever replaced, so a crash at any
    moment leaves the old version or the new. Returns the version folder."""
    version = f"{store.rstrip('/')}/v={uuid.uuid4().hex}"
    df.hint("rebalance", *partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(version)
    # A pointer left incomplete keeps its number to itself.
    taken = names_in(spark, f"{store.rstrip('/')}/{POINTERS}")
    path = f"{store.rstrip('/')}/{POINTERS}/{int(taken[-1]) + 1 if taken else 0:012d}"
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.text(path)
    return version


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """Read the version of ``store`` that its last complete pointer names."""
    return spark.read.parquet(spark.read.text(_pointers(spark, store)[-1]).first()["value"])


def rate_outliers(landed: DataFrame, max_rate: float | None = None) -> DataFrame:
    """Facts with an implausible rate (above the cap) or a negative one
    (reversed intervals), with the reason."""
    cap = rate_cap(max_rate)
    reason = F.when(F.col("res") > F.lit(cap), F.lit("over_cap")).when(F.col("res") < 0, F.lit("negative"))
    return landed.withColumn("reason", reason).where(F.col("reason").isNotNull())
