"""Readers for the tables the jobs start from.

A *root* is a folder holding each table as ``<name>.parquet`` (a file or a
directory of part files). Record tables are read with their explicit
schema, never inferred, and a topic filter reaches the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat import schemas

B2B_RECORDS = "b2b_log_records"
OTT_RECORDS = "ott_log_records"
CPU_RECORDS = "cpu_metric_records"
B2B_LANDED = "b2b_landed_facts"
OTT_LANDED = "ott_landed_facts"
B2B_KPI_STATE = "b2b_kpi_state"
OTT_KPI_STATE = "ott_kpi_state"
BUSI_DOMAIN = "busi_domain"
BUSI_SERVER = "busi_server"
MAX_TRIGGER_BYTES = 8 << 30

_SCHEMAS = {
    B2B_RECORDS: schemas.RECORDS,
    OTT_RECORDS: schemas.RECORDS,
    CPU_RECORDS: schemas.RECORDS,
    B2B_LANDED: schemas.LANDED_B2B,
    OTT_LANDED: schemas.LANDED_OTT,
    B2B_KPI_STATE: schemas.B2B_KPI,
    OTT_KPI_STATE: schemas.OTT_KPI,
    BUSI_DOMAIN: schemas.BUSI_DOMAIN,
    BUSI_SERVER: schemas.BUSI_SERVER,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its explicit schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str, name: str, topics: Iterable[str] | None = None) -> DataFrame:
    """A record table, optionally only some topics (pushed to the scan)."""
    df = read_table(spark, root, name)
    return df if topics is None else df.where(F.col("topic").isin(*list(topics)))


def read_record_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = MAX_TRIGGER_BYTES) -> DataFrame:
    """Record table ``name`` under ``root`` as a stream, whether it is one file
    or a folder of part files. Files are read once, in the order they appear;
    a backlog comes in batches of about ``max_bytes_per_trigger``.

    Offline stand-in for a Kafka subscription; the Kafka form is
    :func:`read_kafka_stream`.
    """
    path = table_path(root, name)
    # A file source takes a single file only through a glob; this one matches just the table.
    return spark.readStream.schema(schemas.RECORDS).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]")


def read_kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str], starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to Kafka topics; ``key`` and ``value`` are decoded to text
    so the result has the record-table schema."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType",
        )
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Envelope lines from text files under ``topic=<name>`` folders, shaped like
    a record table. The line's number stands in for the offset; it holds as long
    as the files and the session's scan settings stay the same."""
    return spark.read.schema("value STRING, topic STRING").text(path).select(
        F.lit(None).cast("string").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
