"""View-type codebooks: vendor codes -> one shared vocabulary."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shared view-type labels (Chinese, as the reports carry them).
ON_DEMAND = "点播"
LIVE = "直播"
CATCH_UP = "回看"
TIME_SHIFT = "时移"
CAROUSEL = "轮播"
NETWORK_RECORDING = "网络个人录制"
OTHER = "其他"

# FH direct video log, field 7.
FH = {"00": ON_DEMAND, "01": LIVE, "04": LIVE, "02": CATCH_UP, "03": TIME_SHIFT, "05": TIME_SHIFT}
# HW direct video log, field 13.
HW = {"200": ON_DEMAND, "201": LIVE, "203": CATCH_UP, "202": TIME_SHIFT}
# ZTE direct video log, field 23.
ZTE = {"1": ON_DEMAND, "2": LIVE, "4": CATCH_UP, "3": TIME_SHIFT, "5": CAROUSEL, "6": NETWORK_RECORDING}
# FH landing feeds (progressive download, segmented stream, errors).
FH_SHORT = {"00": ON_DEMAND, "01": LIVE, "02": CATCH_UP}
# Content codes in HW and ZTE landing records.
CONTENT = {"000000000000": ON_DEMAND, "000000001000": LIVE, "000000002000": CATCH_UP}


def decode(c: Column, codebook: dict[str, str], default: str = OTHER) -> Column:
    """Look ``c`` up in ``codebook``; unknown or null codes give ``default``."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(codebook.items())])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(default))
