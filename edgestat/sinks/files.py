"""File and table sinks: hourly facts, quarantine, report history and the
latest-report table, plus their JDBC forms."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``, none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def read_parts(spark: SparkSession, folder: str, schema: str | T.StructType, fmt: str = "parquet") -> DataFrame:
    """A partitioned store with ``schema``, partition columns included; typed
    and empty when nothing was written yet."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not any("=" in name for name in names_in(spark, folder)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(folder)


def write_hourly(facts: DataFrame, root: str, partition_cols: Sequence[str] = ("vendor", "hour"), mode: str = "append", max_records_per_file: int = 5_000_000) -> None:
    """Write facts as Parquet under ``vendor=.../hour=.../``.

    Rows are gathered by the partition columns first, so each task writes few
    files per directory; adaptive execution splits directories too large for
    one task, and ``maxRecordsPerFile`` bounds file size.
    """
    (
        facts.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .parquet(root)
    )


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected lines as text partitioned by reason. Each line is a
    JSON object holding the record's topic, partition and offset and its
    value verbatim (null stays null), so it can be replayed."""
    line = F.to_json(
        F.struct("topic", "partition", "offset", "value"), {"ignoreNullFields": "false"}
    ).alias("value")
    rejects.select(line, "reason").write.mode(mode).partitionBy("reason").text(path)


QUARANTINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, value STRING"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined lines back as (topic, partition, offset, value, reason)."""
    raw = read_parts(spark, path, "value STRING, reason STRING", "text")
    parsed = F.from_json(F.col("value"), QUARANTINE_SCHEMA)
    return raw.select(parsed["topic"].alias("topic"), parsed["partition"].alias("partition"), parsed["offset"].alias("offset"), parsed["value"].alias("value"), "reason")


def publish_report(spark: SparkSession, report: DataFrame, history: str, latest: str | None = None) -> DataFrame:
    """Add this run of ``report`` to the lasting ``history`` table (one
    ``run=<id>`` folder per run) and, if given, replace ``latest`` with it.
    Returns the rows of this run alone."""
    run = f"{history.rstrip('/')}/run={uuid.uuid4().hex}"
    report.write.parquet(run)
    published = spark.read.schema(report.schema).parquet(run)
    if latest is not None:
        published.write.mode("overwrite").parquet(latest)
    return published


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None, num_partitions: int = 8) -> None:
    """Write to a database table; ``num_partitions`` caps the connections.
    ``mode="overwrite"`` with ``truncate`` keeps the table's column types."""
    props = dict(properties or {})
    writer = df.coalesce(num_partitions).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str], properties: dict[str, str] | None = None) -> DataFrame:
    """Read the named columns of a database table (pruned at the source)."""
    return spark.read.jdbc(url, table, properties=dict(properties or {})).select(*columns)
