import json
import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from edgestat import schemas

ARRIVAL = datetime(2024, 1, 1, 3, 0, 0, tzinfo=timezone.utc)


def records(spark: SparkSession, rows) -> DataFrame:
    """A record table from (topic, value) pairs; offsets are row numbers."""
    data = [(None, value, topic, 0, i, ARRIVAL, 0) for i, (topic, value) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RECORDS)


def envelope(message: str, tags=("CityA",), serverip="192.0.2.1") -> str:
    doc = {"message": message, "serverip": serverip}
    if tags is not None:
        doc["tags"] = list(tags)
    return json.dumps(doc)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def same_bag(left, right, columns) -> list:
    """Rows of ``left`` and ``right`` (lists of dicts) as multisets; returns
    the mismatching rows (empty when equal, floats compared to 1e-6)."""
    from collections import Counter

    def key(r):
        return tuple(("<null>" if r[c] is None else norm(r[c])) for c in columns)

    a, b = Counter(key(r) for r in left), Counter(key(r) for r in right)
    return list((a - b).items())[:5] + list((b - a).items())[:5]
