"""Share each request's bytes across the fixed-width buckets it touches.

For a request ``[s, e]`` with ``d = e - s`` and bucket width ``W``:
``first = floor(s)``, ``last = max(first, floor(e))``; one slice per bucket
``b = first, first + W, ..., last``. A byte measure ``x`` is shared as
``(min(e, b + W) - max(s, b)) * x / d`` when ``d > 0`` and copied whole
otherwise, so a reversed request gives one slice holding all its bytes and
a request ending exactly on a boundary adds a zero-byte slice to the next
bucket (and is counted there). Counts, flags, latency and the duration are
copied to every slice, so per-bucket ``total`` means requests active in it.

Fan-out is bounded: requests longer than ``max_duration_ms`` (a day by
default, e.g. a start clock reset to 1970) give no slices; they are listed
by :func:`overlong`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestat.functions.flags import cache_hit, video_code_flags, web_error_flags
from edgestat.functions.times import floor_to

BUCKET_MS = 300_000
MAX_DURATION_MS = 86_400_000


def prorate(
    df: DataFrame,
    start: str,
    end: str,
    measures: Sequence[str],
    width_ms: int = BUCKET_MS,
    bucket_col: str = "timestamp",
    download_col: str | None = "download_filesize",
    download_of: str = "filesize",
    max_duration_ms: int = MAX_DURATION_MS,
    first_flag: str | None = None,
) -> DataFrame:
    """One row per (request, bucket); ``measures`` are shared by overlap.

    ``download_col`` (if set) is 0 for a zero-length request and the shared
    ``download_of`` otherwise. ``first_flag`` (if set) names a 0/1 column
    marking each request's first slice.
    """
    s, e = F.col(start), F.col(end)
    d = e - s
    w = F.lit(width_ms)
    first = floor_to(s, width_ms)
    last = F.greatest(first, floor_to(e, width_ms))
    kept = df.where(d <= F.lit(max_duration_ms))
    exploded = kept.withColumn("__b", F.explode(F.sequence(first, last, w)))
    b = F.col("__b")
    overlap = (F.least(e, b + w) - F.greatest(s, b)).cast("double")

    def share(c: Column) -> Column:
        return F.when(d > 0, overlap * c / d).otherwise(c)

    out = exploded
    shared = {m: share(F.col(m)) for m in measures}
    if download_col:
        shared[download_col] = F.when(d == 0, F.lit(0.0)).otherwise(share(F.col(download_of)))
    if first_flag:
        shared[first_flag] = F.when(b == first, F.lit(1)).otherwise(F.lit(0))
    shared[bucket_col] = b
    out = out.withColumns(shared).drop("__b")
    return out


def overlong(requests: DataFrame, start: str = "reqstarttime", end: str = "reqendtime", max_duration_ms: int = MAX_DURATION_MS) -> DataFrame:
    """Requests too long to prorate (the ones :func:`prorate` leaves out)."""
    return requests.where((F.col(end) - F.col(start)) > F.lit(max_duration_ms))


B2B_SLICE_COLUMNS = [
    "timestamp", "server_ip", "reqdomain", "filesize", "download_filesize", "upstream_filesize", "sendtime",
    "firsttime", "vendor", "httpstatus_4xx", "httpstatus_5xx", "upstream_4xx", "upstream_5xx", "hit_status",
    "count", "hit_filesize",
]


def with_web_flags(requests: DataFrame) -> DataFrame:
    """Add the error, cache-hit and count columns to web requests."""
    flags = web_error_flags(F.col("httpstatus"), F.col("upstream_httpstatus"))
    hit = cache_hit(F.col("reqhitstatus"), F.col("filesize"))
    return requests.withColumns({**flags, **hit, "count": F.lit(1)})


def b2b_slices(requests: DataFrame, keys: Sequence[str] = ("topic", "partition", "offset"), width_ms: int = BUCKET_MS, extra: Sequence[str] = ()) -> DataFrame:
    """Web request slices: filesize, origin and hit bytes are shared."""
    flagged = with_web_flags(requests)
    sliced = prorate(
        flagged, "reqstarttime", "reqendtime", ["filesize", "upstream_filesize", "hit_filesize"], width_ms,
        first_flag="first_slice" if "first_slice" in extra else None,
    )
    sliced = sliced.withColumn("sendtime", F.col("sendtime").cast("double"))
    cols = [*keys, *B2B_SLICE_COLUMNS, *[c for c in extra if c not in B2B_SLICE_COLUMNS]]
    return sliced.select(*cols)


OTT_SLICE_COLUMNS = [
    "timestamp", "server_ip", "vendor", "viewtype", "http_4xx_count", "http_5xx_count", "http_200_count",
    "http_206_count", "http_301_count", "http_302_count", "http_403_count", "http_404_count", "http_502_count",
    "http_503_count", "upstream_5xx", "filesize", "download_filesize", "tscount", "tsbadcount", "total",
    "firsttime", "upstream_filesize", "sendtime",
]


def ott_slices(requests: DataFrame, keys: Sequence[str] = ("topic", "partition", "offset"), width_ms: int = BUCKET_MS, extra: Sequence[str] = ()) -> DataFrame:
    """Direct video request slices: filesize and origin bytes are shared."""
    flagged = requests.withColumns(
        {**video_code_flags(F.col("httpstatus"), F.col("upstream_httpstatus")), "total": F.lit(1)}
    )
    sliced = prorate(flagged, "reqstarttime", "reqendtime", ["filesize", "upstream_filesize"], width_ms)
    cols = [*keys, *OTT_SLICE_COLUMNS, *[c for c in extra if c not in OTT_SLICE_COLUMNS]]
    return sliced.select(*cols)
