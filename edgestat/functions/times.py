"""Vendor time dialects -> epoch milliseconds, and epoch ms -> local labels.

Every vendor writes times its own way. A dialect pairs an anchored shape
pattern (so a time with trailing text, a one-digit fraction or the wrong
separator is rejected rather than silently read) with a Spark datetime
pattern and the zone the text is written in. Parsing appends an explicit
offset, so results never depend on the session time zone.

Formatting goes the other way with integer arithmetic on epoch ms, which is
likewise independent of the session zone and stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone that vendors' "local" times are written in (China Standard Time,
# no daylight saving).
LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_MS = 8 * 3600 * 1000
UTC = "+00:00"


@dataclass(frozen=True)
class Dialect:
    """A time format: ``shape`` must match the whole text and capture in
    group 1 the part read with ``pattern``; ``utc`` says the text is UTC."""

    shape: str
    pattern: str
    utc: bool = False


# yyyy/MM/dd HH:mm:ss, local (FH web log time)
SLASH_SECONDS = Dialect(r"^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})$", "yyyy/MM/dd HH:mm:ss")
# yyyy/MM/dd HH:mm:ss.SSS, local (FH web request start and end)
SLASH_MILLIS = Dialect(r"^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\.\d{3})$", "yyyy/MM/dd HH:mm:ss.SSS")
# yyyyMMdd'T'HHmmss'Z', UTC (HY web log time)
COMPACT_SECONDS_Z = Dialect(r"^(\d{8}T\d{6})Z$", "yyyyMMdd'T'HHmmss", utc=True)
# yyyyMMdd'T'HHmmss.SSS'Z', UTC (HY web request start and end)
COMPACT_MILLIS_Z = Dialect(r"^(\d{8}T\d{6}\.\d{3})Z$", "yyyyMMdd'T'HHmmss.SSS", utc=True)
# yyyyMMdd'T'HHmmss.SSS, local (FH direct video start and end)
COMPACT_MILLIS = Dialect(r"^(\d{8}T\d{6}\.\d{3})$", "yyyyMMdd'T'HHmmss.SSS")
# yyyyMMdd'T'HHmmss'Z' followed by ignored text such as '+08', UTC (HW direct video)
COMPACT_SECONDS_Z_PREFIX = Dialect(r"^(\d{8}T\d{6})Z.*$", "yyyyMMdd'T'HHmmss", utc=True)
# dd/MMM/yyyy:HH:mm:ss, local; the logged offset is not read (ZTE web)
ACCESS_LOG = Dialect(r"^(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2})$", "dd/MMM/yyyy:HH:mm:ss")
# yyyyMMdd HH:mm:ss.SSS, local (ZTE direct video)
SPACED_MILLIS = Dialect(r"^(\d{8} \d{2}:\d{2}:\d{2}\.\d{3})$", "yyyyMMdd HH:mm:ss.SSS")
# yyyyMMddHHmmss, local (FH landing video)
DIGITS_SECONDS = Dialect(r"^(\d{14})$", "yyyyMMddHHmmss")
# yyyy-MM-dd HH:mm:ss, local (HW landing video)
DASHED_SECONDS = Dialect(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$", "yyyy-MM-dd HH:mm:ss")
# yyyyMMdd HH:mm:ss, local (ZTE landing video)
SPACED_SECONDS = Dialect(r"^(\d{8} \d{2}:\d{2}:\d{2})$", "yyyyMMdd HH:mm:ss")
# yyyy-MM-dd'T'HH:mm:ss with an optional ignored 'Z', local (CPU metrics)
ISO_SECONDS_OPT_Z = Dialect(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z?$", "yyyy-MM-dd'T'HH:mm:ss")

MAX_SPAN_MS = 9e15


def to_epoch_ms(c: Column, dialect: Dialect, local_offset: str = LOCAL_OFFSET) -> Column:
    """Epoch ms of ``c`` read in ``dialect``; null when the text does not
    have the dialect's exact shape or names an impossible date."""
    # Text of another shape leaves the extract empty, which is no time either.
    core = F.regexp_extract(c, dialect.shape, 1)
    offset = UTC if dialect.utc else local_offset
    return F.unix_millis(F.try_to_timestamp(F.concat(core, F.lit(offset)), F.lit(dialect.pattern + "XXX")))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _local_parts(ms: Column, offset_ms: int):
    local = ms + F.lit(offset_ms)
    day = F.floor(local / F.lit(86_400_000))
    tod = local - day * F.lit(86_400_000)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    hh = F.floor(tod / 3_600_000)
    mm = F.floor((tod % 3_600_000) / 60_000)
    ss = F.floor((tod % 60_000) / 1000)
    return date, hh, mm, ss


def format_seconds(ms: Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch ms at the given offset."""
    date, hh, mm, ss = _local_parts(ms, offset_ms)
    return F.concat(date, F.lit(" "), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss))


def format_minute(ms: Column, offset_ms: int = LOCAL_OFFSET_MS, zero_seconds: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:00`` (or ``yyyy-MM-dd HH:mm``) at the offset."""
    date, hh, mm, _ = _local_parts(ms, offset_ms)
    parts = [date, F.lit(" "), _two(hh), F.lit(":"), _two(mm)]
    if zero_seconds:
        parts.append(F.lit(":00"))
    return F.concat(*parts)


def format_hour(ms: Column, offset_ms: int = LOCAL_OFFSET_MS, sep: str = " ") -> Column:
    """``yyyy-MM-dd HH`` (or with another separator, e.g. ``-`` for the
    landing directory names) of epoch ms at the offset."""
    date, hh, _, _ = _local_parts(ms, offset_ms)
    return F.concat(date, F.lit(sep), _two(hh))


def span_ms(millis: Column) -> Column:
    """A duration as whole milliseconds; null when it is too long to add to a time."""
    return F.when(F.abs(millis) <= F.lit(MAX_SPAN_MS), millis.try_cast("long"))


def floor_to(ms: Column, width_ms: int) -> Column:
    """Floor epoch ms to a multiple of ``width_ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))


def floor_second(ms: int) -> int:
    return ms - ms % 1000
