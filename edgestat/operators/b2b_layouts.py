"""Web delivery (B2B) log layouts: FH and HY pipe logs, ZTE access logs.

Each vendor has two readings of the same line:

- a *request* (the KPI path): interval, bytes, statuses and first-byte time;
- a *fact* (the landing path): the request plus log time, envelope city,
  transfer rates, error flags and cache hit.

ZTE differs between the two: the KPI path takes the logged time as the
request end, the landing path as the start (and keeps only ``.com`` and
``.cn`` domains, with no origin bytes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.functions import times
from edgestat.functions.flags import cache_hit, web_error_flags
from edgestat.functions.text import (
    DIGITS,
    NUMBER,
    before_colon,
    contains,
    java_trim,
    matches,
    number_or_zero,
)
from edgestat.operators.normalize import PIPE, QUOTE, Layout, Line

UNKNOWN_CITY = "未知城市"  # "unknown city", the label for a missing city tag

FH_TOPIC = "cdn_b2b_fh"
HY_TOPIC = "cdn_b2b_hy"
ZTE_TOPIC = "cdn_b2b_zte"
TOPICS = (FH_TOPIC, HY_TOPIC, ZTE_TOPIC)
VENDOR_OF_TOPIC = {FH_TOPIC: "fh", HY_TOPIC: "hy", ZTE_TOPIC: "zte"}

MIB = 1048576.0


def city(tags: Column) -> Column:
    """First envelope tag trimmed of spaces and tabs; the unknown-city label
    when tags are absent or empty."""
    first = F.get(tags, 0)
    return F.when(first.isNull(), F.lit(UNKNOWN_CITY)).otherwise(F.regexp_replace(first, r"^[ \t]+|[ \t]+$", ""))


def rate(nbytes: Column, millis: Column) -> Column:
    """MiB per second over ``millis``; 0 for a zero-length interval and
    negative for a reversed one."""
    return F.when(millis != 0, nbytes / F.lit(MIB) / millis * F.lit(1000.0)).otherwise(F.lit(0.0))


def _fact_extras(req: dict[str, Column], tags: Column, log_time: Column) -> dict[str, Column]:
    d = req["reqendtime"] - req["reqstarttime"]
    out = {
        "timestamp": log_time,
        "city": city(tags),
        **{k: req[k] for k in ("server_ip", "reqdomain", "filesize", "upstream_filesize", "reqstarttime", "reqendtime")},
        "res": rate(req["filesize"], d),
        "upres": rate(req["upstream_filesize"], d),
        "firsttime": req["firsttime"],
        "vendor": req["vendor"],
        **web_error_flags(req["httpstatus"], req["upstream_httpstatus"]),
    }
    hit = cache_hit(req["reqhitstatus"], req["filesize"])
    out["hit_status"] = hit["hit_status"]
    out["count"] = F.lit(1)
    out["hit_filesize"] = hit["hit_filesize"]
    return out


# --------------------------------------------------------------------------- FH / HY


def _pipe_layout(vendor: str, topic: str, facts: bool) -> Layout:
    """FH (46 fields, local times) and HY (64 fields, UTC times)."""
    if vendor == "fh":
        n_fields, interval, log_dialect = 46, times.SLASH_MILLIS, times.SLASH_SECONDS
    else:
        n_fields, interval, log_dialect = 64, times.COMPACT_MILLIS_Z, times.COMPACT_SECONDS_Z

    def prepare(line: Line) -> dict[str, Column]:
        out = {
            "start": times.to_epoch_ms(line.f(15), interval),
            "end": times.to_epoch_ms(line.f(16), interval),
            "response": times.to_epoch_ms(line.f(17), interval),
        }
        if facts:
            out["logged"] = times.to_epoch_ms(line.f(0), log_dialect)
        return out

    def rules(line: Line):
        out = [
            ("field_count", line.n == n_fields),
            ("empty_time", line.f(0) != F.lit("")),
            ("bad_server", contains(line.f(1), ".")),
            ("bad_number", matches(line.f(14), DIGITS)),
            ("bad_time", line.v("start").isNotNull() & line.v("end").isNotNull()),
        ]
        if facts:
            out.append(("bad_log_time", line.v("logged").isNotNull()))
        return out

    def request(line: Line) -> dict[str, Column]:
        start, end = line.v("start"), line.v("end")
        domain = before_colon(line.f(6)) if vendor == "fh" else line.f(6)
        return {
            "server_ip": line.f(1),
            "reqdomain": domain,
            "filesize": line.f(14).try_cast("double"),
            "upstream_filesize": number_or_zero(line.f(31), DIGITS),
            "reqstarttime": start,
            "reqendtime": end,
            "sendtime": end - start,
            "firsttime": F.when(line.v("response").isNotNull(), (line.v("response") - start) / F.lit(1000.0)).otherwise(
                F.lit(0.0)
            ),
            "vendor": F.lit(vendor),
            "httpstatus": line.f(11),
            "upstream_httpstatus": line.f(41),
            "reqhitstatus": line.f(12),
        }

    def columns(line: Line) -> dict[str, Column]:
        req = request(line)
        return _fact_extras(req, line.tags, line.v("logged")) if facts else req

    name = f"b2b_{vendor}_{'facts' if facts else 'requests'}"
    schema = schemas.B2B_FACT if facts else schemas.B2B_REQUEST
    return Layout(name, topic, PIPE, schema, rules, columns, prepare)


# --------------------------------------------------------------------------- ZTE


def _zte_layout(topic: str, facts: bool) -> Layout:
    """Quote-delimited access log: ``q`` is the line split on ``"``; ``a`` and
    ``b`` are the trimmed third and fifth parts split on single spaces."""

    def prepare(line: Line) -> dict[str, Column]:
        a = F.split(java_trim(line.f(2)), " ")
        b = F.split(java_trim(line.f(4)), " ")
        # a[1] is "[dd/MMM/yyyy:HH:mm:ss"; the bracket is dropped and the
        # logged offset (a[2]) is not read.
        t = times.to_epoch_ms(F.substr(F.get(a, 1), F.lit(2)), times.ACCESS_LOG)
        return {"a": a, "b": b, "t": t}

    def rules(line: Line):
        a, b = line.v("a"), line.v("b")
        out = [
            ("bad_number", matches(line.f(9), NUMBER) & matches(F.get(a, 0), NUMBER) & matches(F.get(b, 1), NUMBER)),
            ("field_count", F.size(a) >= 2),
            ("bad_time", line.v("t").isNotNull()),
        ]
        if facts:
            domain = java_trim(line.f(1))
            out.append(("bad_server", contains(java_trim(line.f(0)), ".")))
            out.append(("bad_domain", domain.endswith(".com") | domain.endswith(".cn")))
        return out

    def columns(line: Line) -> dict[str, Column]:
        a, b, t = line.v("a"), line.v("b"), line.v("t")
        seconds = line.f(9).try_cast("double")
        millis = times.span_ms(seconds * F.lit(1000.0))
        hit_status = java_trim(line.f(11))
        filesize = F.get(b, 1).try_cast("double")
        if facts:
            start, end = t, t + millis
            origin = F.lit(0.0)
        else:
            start, end = t - millis, t
            third = F.get(b, 2)
            take_origin = contains(hit_status, "MISS") & ~F.coalesce(third.contains("-"), F.lit(False))
            origin = F.when(take_origin, F.coalesce(F.try_element_at(b, F.lit(-1)).try_cast("double"), F.lit(0.0))).otherwise(
                F.lit(0.0)
            )
        req = {
            "server_ip": java_trim(line.f(0)),
            "reqdomain": java_trim(line.f(1)),
            "filesize": filesize,
            "upstream_filesize": origin,
            "reqstarttime": start,
            "reqendtime": end,
            "sendtime": end - start,
            "firsttime": F.get(a, 0).try_cast("double"),
            "vendor": F.lit("zte"),
            "httpstatus": F.get(b, 0),
            "upstream_httpstatus": java_trim(line.f(12)),
            "reqhitstatus": hit_status,
        }
        if not facts:
            return req
        out = _fact_extras(req, line.tags, t)
        # The landing path's rate uses the logged duration in seconds; it
        # carries no origin bytes, so the origin rate is 0.
        out["res"] = F.when(seconds != 0, filesize / F.lit(MIB) / seconds).otherwise(F.lit(0.0))
        out["upres"] = F.lit(0.0)
        return out

    name = f"b2b_zte_{'facts' if facts else 'requests'}"
    schema = schemas.B2B_FACT if facts else schemas.B2B_REQUEST
    return Layout(name, topic, QUOTE, schema, rules, columns, prepare)


def fh_requests(topic: str = FH_TOPIC) -> Layout:
    return _pipe_layout("fh", topic, facts=False)


def hy_requests(topic: str = HY_TOPIC) -> Layout:
    return _pipe_layout("hy", topic, facts=False)


def zte_requests(topic: str = ZTE_TOPIC) -> Layout:
    return _zte_layout(topic, facts=False)


def fh_facts(topic: str = FH_TOPIC) -> Layout:
    return _pipe_layout("fh", topic, facts=True)


def hy_facts(topic: str = HY_TOPIC) -> Layout:
    return _pipe_layout("hy", topic, facts=True)


def zte_facts(topic: str = ZTE_TOPIC) -> Layout:
    return _zte_layout(topic, facts=True)


def request_layouts() -> list[Layout]:
    return [fh_requests(), hy_requests(), zte_requests()]


def fact_layouts() -> list[Layout]:
    return [fh_facts(), hy_facts(), zte_facts()]
