"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name TYPE, name TYPE, ..."`` (flat columns
    of simple types), without needing a running session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


RECORDS = struct(
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)

B2B_REQUEST = struct(
    "server_ip STRING, reqdomain STRING, filesize DOUBLE, upstream_filesize DOUBLE, reqstarttime BIGINT, "
    "reqendtime BIGINT, sendtime BIGINT, firsttime DOUBLE, vendor STRING, httpstatus STRING, "
    "upstream_httpstatus STRING, reqhitstatus STRING"
)

B2B_FACT_DDL = (
    "timestamp BIGINT, city STRING, server_ip STRING, reqdomain STRING, filesize DOUBLE, upstream_filesize DOUBLE, "
    "reqstarttime BIGINT, reqendtime BIGINT, res DOUBLE, upres DOUBLE, firsttime DOUBLE, vendor STRING, "
    "httpstatus_4xx INT, httpstatus_5xx INT, upstream_4xx INT, upstream_5xx INT, hit_status INT, count INT, "
    "hit_filesize DOUBLE"
)
B2B_FACT = struct(B2B_FACT_DDL)
LANDED_B2B = struct(B2B_FACT_DDL + ", feed STRING, hour STRING")

OTT_REQUEST = struct(
    "server_ip STRING, viewtype STRING, filesize DOUBLE, upstream_filesize DOUBLE, reqstarttime BIGINT, "
    "reqendtime BIGINT, sendtime BIGINT, firsttime DOUBLE, vendor STRING, httpstatus STRING, "
    "upstream_httpstatus STRING, tscount INT, tsbadcount INT"
)

OTT_FACT_DDL = (
    "server_ip STRING, viewtype STRING, vendor STRING, res DOUBLE, starttime BIGINT, endtime BIGINT, "
    "firsttime DOUBLE, httpstatus_2xx INT, httpstatus_3xx INT, httpstatus_4xx INT, httpstatus_5xx INT, "
    "upstatus_5xx INT, total INT"
)
OTT_FACT = struct(OTT_FACT_DDL)
LANDED_OTT = struct(OTT_FACT_DDL + ", feed STRING, hour STRING")

B2B_KPI_KEYS = ("time_stamp", "server_ip", "reqdomain", "vendor")
B2B_KPI = struct(
    "time_stamp BIGINT, format_timestamp STRING, server_ip STRING, reqdomain STRING, vendor STRING, "
    "httpstatus_4xx_count BIGINT, httpstatus_5xx_count BIGINT, upstream_4xx_count BIGINT, "
    "upstream_5xx_count BIGINT, sum_hitstatus BIGINT, sum_filesize DOUBLE, total BIGINT, sum_firsttime DOUBLE, "
    "sum_hitfilesize DOUBLE, sum_upstream_filesize DOUBLE, sum_sendtime DOUBLE, sum_download_filesize DOUBLE"
)

OTT_KPI_KEYS = ("time_stamp", "server_ip", "vendor", "viewtype")
OTT_KPI = struct(
    "time_stamp BIGINT, server_ip STRING, vendor STRING, viewtype STRING, format_timestamp STRING, "
    "count_4xx BIGINT, count_5xx BIGINT, count_200 BIGINT, count_206 BIGINT, count_301 BIGINT, count_302 BIGINT, "
    "count_403 BIGINT, count_404 BIGINT, count_502 BIGINT, count_503 BIGINT, sum_filesize DOUBLE, "
    "sum_download_filesize DOUBLE, sum_tscount BIGINT, sum_tsbadcount BIGINT, total BIGINT, sum_firsttime DOUBLE, "
    "sum_upstream_filesize DOUBLE, sum_sendtime BIGINT"
)

CPU_SAMPLE = struct(
    "cpu_time_stamp BIGINT, cpu_time_stamp2 BIGINT, instance STRING, city STRING, business STRING, "
    "group_name STRING, server_ip STRING, vendor STRING, mode STRING, cpu STRING, value DOUBLE"
)

BUSI_DOMAIN = struct("domain STRING, busi_name STRING")
BUSI_SERVER = struct("busi_ipv4 STRING, region STRING, busi_grpname STRING")


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema]
