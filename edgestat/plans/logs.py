"""Parsed log tables: requests, facts and slices from record tables.

Each function takes a record table (batch or streaming) and returns a typed
DataFrame; the topic filter is applied first so it reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions.times import LOCAL_OFFSET_MS, floor_to, format_hour
from edgestat.operators import b2b_layouts, normalize, ott_layouts, prorate
from edgestat.operators.normalize import Layout


def parsed(records: DataFrame, layouts: Sequence[Layout], with_columns: bool = True, carry: Sequence[str] = normalize.CARRIED) -> DataFrame:
    """Records of the layouts' topics, parsed, with a reject ``reason``."""
    return normalize.parse(normalize.for_topics(records, [lay.topic for lay in layouts]), layouts, with_columns, carry)


def accepted(records: DataFrame, layouts: Sequence[Layout], extra: Sequence[str] = ()) -> DataFrame:
    """Accepted lines of the layouts' topics with their typed columns."""
    p = parsed(records, layouts, carry=[c for c in extra if c in normalize.CARRIED])
    cols = [*normalize.RECORD_KEYS, *extra, *schemas.names(layouts[0].schema)]
    return p.where(F.col("reason").isNull()).select(*cols)


def failed_requests(records: DataFrame, layouts: Sequence[Layout], columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Accepted requests that the server or its origin answered with a 5xx status,
    with the typed columns named. Other lines are dropped before their times are read."""
    failed = lambda column: column("httpstatus").startswith("5") | column("upstream_httpstatus").startswith("5")
    p = normalize.parse(normalize.for_topics(records, [lay.topic for lay in layouts]), layouts, carry=extra, columns=columns, only=failed)
    return p.where(F.col("reason").isNull()).select(*normalize.RECORD_KEYS, *extra, *columns)


def b2b_requests(records: DataFrame, layouts: Sequence[Layout] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Web requests of the FH, HY and ZTE feeds (the KPI reading)."""
    return accepted(records, layouts or b2b_layouts.request_layouts(), extra)


def b2b_facts(records: DataFrame, layouts: Sequence[Layout] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Web facts of the FH, HY and ZTE feeds (the landing reading)."""
    return accepted(records, layouts or b2b_layouts.fact_layouts(), extra)


def ott_requests(records: DataFrame, layouts: Sequence[Layout] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Direct video requests of the FH, HW and ZTE feeds."""
    return accepted(records, layouts or ott_layouts.request_layouts(), extra)


def ott_facts(records: DataFrame, layouts: Sequence[Layout] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Video facts of the five landing feeds."""
    return accepted(records, layouts or ott_layouts.fact_layouts(), extra)


def b2b_slices(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Web request slices over five-minute buckets."""
    req_extra = [c for c in extra if c in ("arrival",)]
    return prorate.b2b_slices(b2b_requests(records, extra=req_extra), extra=extra)


def ott_slices(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Direct video request slices over five-minute buckets."""
    return prorate.ott_slices(ott_requests(records), extra=extra)


def event_hour(start: str, end: str, sep: str = "-") -> F.Column:
    """Hour of ``max(start, end)`` at +08:00: where a request belongs once it
    has ended, whichever way its interval points."""
    return format_hour(F.greatest(F.col(start), F.col(end)), LOCAL_OFFSET_MS, sep)


def hour_of(col: str) -> F.Column:
    """``yyyy-MM-dd HH`` at +08:00 of an epoch-ms column."""
    return format_hour(F.col(col))


def bucket_of(col: str, width_ms: int = prorate.BUCKET_MS) -> F.Column:
    return floor_to(F.col(col), width_ms)
