"""Status and cache flags as summable 0/1 integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgestat.functions.text import contains, flag, starts_with

# Codes the direct video KPIs count one by one.
OTT_CODES = ("200", "206", "301", "302", "403", "404", "502", "503")


def web_error_flags(status: Column, origin_status: Column) -> dict[str, Column]:
    """Edge errors count only when the origin returned the same class; origin
    errors count by the origin status alone."""
    return {
        "httpstatus_4xx": flag(starts_with(status, "4") & starts_with(origin_status, "4")),
        "httpstatus_5xx": flag(starts_with(status, "5") & starts_with(origin_status, "5")),
        "upstream_4xx": flag(starts_with(origin_status, "4")),
        "upstream_5xx": flag(starts_with(origin_status, "5")),
    }


def cache_hit(cache_status: Column, filesize: Column) -> dict[str, Column]:
    """A hit when the cache status contains ``HIT`` (case-sensitive); hit
    bytes are then the bytes, else 0."""
    hit = contains(cache_status, "HIT")
    return {
        "hit_status": flag(hit),
        "hit_filesize": F.when(hit, filesize).otherwise(F.lit(0.0)),
    }


def video_code_flags(status: Column, origin_status: Column) -> dict[str, Column]:
    """Direct video flags by exact code; 4xx means 403 or 404 and 5xx means
    502 or 503, so codes such as 400 or 500 set nothing."""
    out = {f"http_{code}_count": flag(status == F.lit(code)) for code in OTT_CODES}
    flags = {
        "http_4xx_count": flag(status.isin("403", "404")),
        "http_5xx_count": flag(status.isin("502", "503")),
    }
    flags.update(out)
    flags["upstream_5xx"] = flag(starts_with(origin_status, "5"))
    return flags


def status_class_flags(status: Column, origin_status: Column | None = None) -> dict[str, Column]:
    """Landing video flags by the first character of the status."""
    out = {f"httpstatus_{k}xx": flag(starts_with(status, str(k))) for k in (2, 3, 4, 5)}
    out["upstatus_5xx"] = flag(starts_with(origin_status, "5")) if origin_status is not None else F.lit(0)
    return out
