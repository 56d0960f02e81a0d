"""Video (OTT) log layouts.

Direct feeds (FH, HW, ZTE) become *requests* for the five-minute KPIs.
Landing feeds (FH progressive download, FH segmented stream, FH errors, HW
and ZTE access logs) become *facts* for the concurrency reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions import codebooks, times
from edgestat.functions.flags import status_class_flags
from edgestat.functions.text import (
    DIGITS,
    DIGITS_AND_DOTS,
    NUMBER,
    before_colon,
    contains,
    is_null_token,
    java_trim,
    matches,
    measure_or_zero,
    number_or_zero,
)
from edgestat.operators.b2b_layouts import rate
from edgestat.operators.normalize import PIPE, Layout, Line

FH_TOPIC = "cdn_ott_fh"
HW_TOPIC = "cdn_ott_hw"
ZTE_TOPIC = "cdn_ott_zte"
DIRECT_TOPICS = (FH_TOPIC, HW_TOPIC, ZTE_TOPIC)

FH_HDP_TOPIC = "cdn_ott_fh_hdp"
FH_HLS_TOPIC = "cdn_ott_fh_hls"
FH_ERR_TOPIC = "cdn_ott_fh_err"
HW_ACC_TOPIC = "cdn_ott_hw_acc"
ZTE_ACC_TOPIC = "cdn_ott_zte_acc"
LANDING_TOPICS = (FH_HDP_TOPIC, FH_HLS_TOPIC, FH_ERR_TOPIC, HW_ACC_TOPIC, ZTE_ACC_TOPIC)

# Host marker of HW content URLs whose first path segment is the portal.
HW_PORTAL_MARKER = "portal.example.cn"


def _request(line: Line, start: Column, end: Column, **cols: Column) -> dict[str, Column]:
    return {
        "server_ip": cols["server_ip"],
        "viewtype": cols["viewtype"],
        "filesize": cols["filesize"],
        "upstream_filesize": cols["upstream_filesize"],
        "reqstarttime": start,
        "reqendtime": end,
        "sendtime": end - start,
        "firsttime": cols["firsttime"],
        "vendor": F.lit(cols["vendor"]),
        "httpstatus": cols["httpstatus"],
        "upstream_httpstatus": cols["upstream_httpstatus"],
        "tscount": F.lit(0),
        "tsbadcount": F.lit(0),
    }


def fh_requests(topic: str = FH_TOPIC) -> Layout:
    """57 fields; local times; no latency; the origin status is always 0."""

    def prepare(line: Line):
        return {
            "start": times.to_epoch_ms(line.f(13), times.COMPACT_MILLIS),
            "end": times.to_epoch_ms(line.f(14), times.COMPACT_MILLIS),
        }

    def rules(line: Line):
        return [
            ("field_count", line.n == 57),
            ("bad_time", line.v("start").isNotNull() & line.v("end").isNotNull()),
            ("end_before_start", line.v("end") >= line.v("start")),
            ("bad_server", contains(line.f(21), ".")),
            ("bad_number", matches(line.f(25), NUMBER)),
        ]

    def columns(line: Line):
        origin = F.when(is_null_token(line.f(51)), F.lit(0.0)).otherwise(number_or_zero(line.f(51)))
        return _request(
            line, line.v("start"), line.v("end"),
            server_ip=line.f(21), viewtype=codebooks.decode(line.f(7), codebooks.FH),
            filesize=line.f(25).try_cast("double"), upstream_filesize=origin, firsttime=F.lit(0.0),
            vendor="fh", httpstatus=line.f(35), upstream_httpstatus=F.lit("0"),
        )

    return Layout("ott_fh_requests", topic, PIPE, schemas.OTT_REQUEST, rules, columns, prepare)


def hw_requests(topic: str = HW_TOPIC) -> Layout:
    """37 or more fields; UTC times to the second (text after the Z ignored)."""

    def prepare(line: Line):
        return {
            "start": times.to_epoch_ms(line.f(23), times.COMPACT_SECONDS_Z_PREFIX),
            "end": times.to_epoch_ms(line.f(24), times.COMPACT_SECONDS_Z_PREFIX),
        }

    def rules(line: Line):
        return [
            ("field_count", line.n >= 37),
            ("bad_time", line.v("start").isNotNull() & line.v("end").isNotNull()),
            ("end_before_start", line.v("end") >= line.v("start")),
            ("bad_number", matches(line.f(20), NUMBER) & matches(line.f(28), NUMBER) & matches(line.f(31), NUMBER)),
        ]

    def columns(line: Line):
        return _request(
            line, line.v("start"), line.v("end"),
            server_ip=before_colon(line.f(4)), viewtype=codebooks.decode(line.f(13), codebooks.HW),
            filesize=line.f(20).try_cast("double"), upstream_filesize=line.f(28).try_cast("double"),
            firsttime=line.f(31).try_cast("double"), vendor="hw", httpstatus=line.f(26),
            upstream_httpstatus=F.lit("0"),
        )

    return Layout("ott_hw_requests", topic, PIPE, schemas.OTT_REQUEST, rules, columns, prepare)


def zte_requests(topic: str = ZTE_TOPIC) -> Layout:
    """51 or more fields; trimmed local times of an exact shape; malformed
    measures become 0."""

    def prepare(line: Line):
        return {
            "start": times.to_epoch_ms(java_trim(line.f(8)), times.SPACED_MILLIS),
            "end": times.to_epoch_ms(java_trim(line.f(9)), times.SPACED_MILLIS),
        }

    def rules(line: Line):
        return [
            ("field_count", line.n >= 51),
            ("bad_time", line.v("start").isNotNull() & line.v("end").isNotNull()),
            ("end_before_start", line.v("end") >= line.v("start")),
        ]

    def columns(line: Line):
        return _request(
            line, line.v("start"), line.v("end"),
            server_ip=line.f(2), viewtype=codebooks.decode(line.f(23), codebooks.ZTE),
            filesize=number_or_zero(line.f(14)), upstream_filesize=number_or_zero(line.f(50)),
            firsttime=number_or_zero(line.f(32)), vendor="zte", httpstatus=line.f(37),
            upstream_httpstatus=java_trim(line.f(46)),
        )

    return Layout("ott_zte_requests", topic, PIPE, schemas.OTT_REQUEST, rules, columns, prepare)


# --------------------------------------------------------------------------- landing facts


def _fact(end: Column, duration_ms: Column, nbytes: Column | None, **cols) -> dict[str, Column]:
    start = end - times.span_ms(duration_ms) if duration_ms is not None else end
    flags = cols["flags"]
    return {
        "server_ip": cols["server_ip"],
        "viewtype": cols["viewtype"],
        "vendor": F.lit(cols["vendor"]),
        "res": rate(nbytes, duration_ms) if nbytes is not None else F.lit(0.0),
        "starttime": start,
        "endtime": end,
        "firsttime": cols["firsttime"],
        **flags,
        "total": F.lit(1),
    }


def _fixed_flags(**ones: int) -> dict[str, Column]:
    names = ("httpstatus_2xx", "httpstatus_3xx", "httpstatus_4xx", "httpstatus_5xx", "upstatus_5xx")
    return {n: F.lit(ones.get(n, 0)) for n in names}


def _fh_transfer(name: str, topic: str, n_fields: int, end_i: int, firsttime_i: int) -> Layout:
    """FH progressive-download and segmented-stream records: duration in
    seconds, bytes in KiB, always 2xx; the server is the envelope's."""

    def prepare(line: Line):
        return {"end": times.to_epoch_ms(line.f(end_i), times.DIGITS_SECONDS)}

    def rules(line: Line):
        return [("field_count", line.n == n_fields), ("bad_time", line.v("end").isNotNull())]

    def columns(line: Line):
        seconds = measure_or_zero(line.f(11), DIGITS)
        kib = measure_or_zero(line.f(12), DIGITS)
        return _fact(
            line.v("end"), seconds * F.lit(1000.0), kib * F.lit(1024.0),
            server_ip=line.serverip, viewtype=codebooks.decode(line.f(6), codebooks.FH_SHORT), vendor="fh",
            firsttime=measure_or_zero(line.f(firsttime_i), DIGITS), flags=_fixed_flags(httpstatus_2xx=1),
        )

    return Layout(name, topic, PIPE, schemas.OTT_FACT, rules, columns, prepare)


def fh_hdp_facts(topic: str = FH_HDP_TOPIC) -> Layout:
    return _fh_transfer("ott_fh_hdp_facts", topic, 23, 10, 14)


def fh_hls_facts(topic: str = FH_HLS_TOPIC) -> Layout:
    return _fh_transfer("ott_fh_hls_facts", topic, 38, 8, 16)


def fh_error_facts(topic: str = FH_ERR_TOPIC) -> Layout:
    """15 fields; a zero-length fact flagged as a server error."""

    def prepare(line: Line):
        return {"end": times.to_epoch_ms(line.f(10), times.DIGITS_SECONDS)}

    def rules(line: Line):
        return [("field_count", line.n == 15), ("bad_time", line.v("end").isNotNull())]

    def columns(line: Line):
        return _fact(
            line.v("end"), None, None,
            server_ip=line.f(9), viewtype=codebooks.decode(line.f(0), codebooks.FH_SHORT), vendor="fh",
            firsttime=F.lit(0.0), flags=_fixed_flags(httpstatus_5xx=1),
        )

    return Layout("ott_fh_error_facts", topic, PIPE, schemas.OTT_FACT, rules, columns, prepare)


def url_view_type(url: Column, marker: str = HW_PORTAL_MARKER) -> Column:
    """Decode the content code in a URL: segment 1 when the URL carries the
    portal marker, else segment 0."""
    parts = F.split(url, "/")
    code = F.when(contains(url, marker), F.get(parts, 1)).otherwise(F.get(parts, 0))
    return codebooks.decode(code, codebooks.CONTENT)


def hw_facts(topic: str = HW_ACC_TOPIC, marker: str = HW_PORTAL_MARKER) -> Layout:
    """17 fields; duration in ms; the view type comes from the URL."""

    def prepare(line: Line):
        return {"end": times.to_epoch_ms(line.f(1), times.DASHED_SECONDS)}

    def rules(line: Line):
        return [
            ("field_count", line.n == 17),
            ("bad_time", line.v("end").isNotNull()),
            ("bad_number", matches(line.f(2), NUMBER) & matches(line.f(3), NUMBER) & matches(line.f(8), NUMBER)),
        ]

    def columns(line: Line):
        return _fact(
            line.v("end"), line.f(3).try_cast("double"), line.f(8).try_cast("double"),
            server_ip=java_trim(before_colon(line.f(15))), viewtype=url_view_type(line.f(5), marker), vendor="hw",
            firsttime=line.f(2).try_cast("double"), flags=status_class_flags(line.f(7), line.f(16)),
        )

    return Layout("ott_hw_facts", topic, PIPE, schemas.OTT_FACT, rules, columns, prepare)


def zte_facts(topic: str = ZTE_ACC_TOPIC) -> Layout:
    """38 or more fields with shape checks on the time and measures."""

    def prepare(line: Line):
        return {"end": times.to_epoch_ms(line.f(7), times.SPACED_SECONDS)}

    def rules(line: Line):
        return [
            ("field_count", line.n >= 38),
            ("bad_time", line.v("end").isNotNull()),
            (
                "bad_number",
                matches(line.f(13), DIGITS_AND_DOTS) & matches(line.f(14), DIGITS_AND_DOTS) & matches(line.f(32), DIGITS_AND_DOTS),
            ),
        ]

    def columns(line: Line):
        return _fact(
            line.v("end"), line.f(13).try_cast("double"), line.f(14).try_cast("double"),
            server_ip=line.f(2), viewtype=codebooks.decode(line.f(27), codebooks.CONTENT), vendor="zte",
            firsttime=line.f(32).try_cast("double"), flags=status_class_flags(line.f(37)),
        )

    return Layout("ott_zte_facts", topic, PIPE, schemas.OTT_FACT, rules, columns, prepare)


def request_layouts() -> list[Layout]:
    return [fh_requests(), hw_requests(), zte_requests()]


def fact_layouts() -> list[Layout]:
    return [fh_hdp_facts(), fh_hls_facts(), fh_error_facts(), hw_facts(), zte_facts()]
