"""Interval predicates over landed facts, and the settled report instant.

Bounds are passed as literals, so Parquet statistics on the start and end
columns can skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_RATE = 100_000_000.0
REPORT_DELAY_MS = 1_800_000
VENDOR_REPORT_DELAY_MS = 600_000
MAX_FIRST_PACKET_MS = 5000.0


def active_at(df: DataFrame, t: int, start: str = "reqstarttime", end: str = "reqendtime") -> DataFrame:
    """Requests in flight at ``t``: ``start <= t <= end`` (reversed requests
    never qualify)."""
    return df.where((F.col(start) <= F.lit(t)) & (F.col(end) >= F.lit(t)))


def overlapping(df: DataFrame, lo: int, hi: int, start: str = "reqstarttime", end: str = "reqendtime") -> DataFrame:
    """Requests touching the closed window ``[lo, hi]``: an endpoint inside
    it, or covering it. A reversed request qualifies only by an endpoint, so
    this is not the same as ``start <= hi and end >= lo``."""
    s, e = F.col(start), F.col(end)
    return df.where(s.between(lo, hi) | e.between(lo, hi) | ((s < F.lit(lo)) & (e > F.lit(hi))))


def endpoint_within(df: DataFrame, lo: int, hi: int, start: str = "reqstarttime", end: str = "reqendtime") -> DataFrame:
    """Requests with an endpoint strictly inside ``(lo, hi)``; covering
    requests and endpoints on the bounds are excluded."""
    s, e = F.col(start), F.col(end)
    return df.where(((s > F.lit(lo)) & (s < F.lit(hi))) | ((e > F.lit(lo)) & (e < F.lit(hi))))


def rate_cap(max_rate: float | None) -> float:
    """A negative or missing cap means the default of 100,000,000 MiB/s."""
    return DEFAULT_MAX_RATE if max_rate is None or max_rate < 0 else float(max_rate)


def cap_rate(df: DataFrame, max_rate: float | None = None, col: str = "res") -> DataFrame:
    """Drop rate outliers: keep ``res <= cap``."""
    return df.where(F.col(col) <= F.lit(rate_cap(max_rate)))


def cap_first_packet(df: DataFrame, max_ms: float = MAX_FIRST_PACKET_MS) -> DataFrame:
    """Keep facts whose first-packet delay is at most ``max_ms``."""
    return df.where(F.col("firsttime") <= F.lit(max_ms))


def settled_instant(now_ms: int, delay_ms: int = REPORT_DELAY_MS) -> int:
    """The instant a report measures: ``now`` floored to the second, minus
    the delay that lets late logs land first."""
    return now_ms - now_ms % 1000 - delay_ms
