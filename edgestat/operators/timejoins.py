"""Joins on time: the latest earlier row, and overlapping intervals.

Both split a busy key by time, so no task gets all rows of one server or domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
LEVELS = 32


def latest_before(rows: DataFrame, history: DataFrame, key: str, at: str, history_at: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``latest``: the row of ``history`` (as a struct) with the same
    ``key`` and the latest ``history_at`` at or before ``at``, however old; null if none.

    Both sides are merged in order of time within chunks of ``chunk_ms``. The last
    history row of every chunk is kept aside per key, for the rows that come
    before the first one of their own chunk. Of history rows at the same time the
    greatest counts. Rows without a key or a time get null.
    """
    chunk = lambda c: F.floor(F.col(c) / chunk_ms)
    whole = F.struct(*history.columns)
    there = history.where(F.col(key).isNotNull() & F.col(history_at).isNotNull())
    past = there.select(F.col(key).alias("key"), chunk(history_at).alias("chunk"), F.col(history_at).alias("at"), whole.alias("latest"))
    asked = rows.select(F.col(key).alias("key"), chunk(at).alias("chunk"), F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    # Rows that can't match are spread out instead of meeting under one null key.
    lost = F.col("key").isNull() | F.col("at").isNull()
    asked = asked.withColumn("chunk", F.when(lost, -1 - F.pmod(F.xxhash64("row"), F.lit(1 << 20))).otherwise(F.col("chunk")))
    both = asked.unionByName(past, allowMissingColumns=True)
    order = Window.partitionBy("key", "chunk").orderBy("at", F.col("row").isNotNull(), "latest").rowsBetween(Window.unboundedPreceding, 0)
    merged = both.withColumn("near", F.last("latest", ignorenulls=True).over(order)).where("row is not null")

    ends = past.groupBy("key", "chunk").agg(F.max(F.struct("at", "latest")).alias("end"))
    ends = ends.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", F.col("end.latest").alias("latest")))).alias("ends"))
    before = F.filter("ends", lambda end: end["chunk"] < F.col("chunk"))
    carried = F.try_element_at(before, F.lit(-1))["latest"]
    return merged.join(ends, "key", "left").select("row.*", F.when(F.col("at").isNotNull(), F.coalesce("near", carried)).alias("latest"))


def overlaps(rows: DataFrame, spans: DataFrame, on: str, row_ends: tuple[Column, Column], span_ends: tuple[Column, Column], cell_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Every pair of a row and a span with equal ``on`` whose closed intervals
    (epoch ms) share an instant, once: the row's columns as struct ``row``, the span's as ``span``.

    Either the row starts inside the span, and then they meet in the cell of
    ``cell_ms`` where the row starts; or the span starts later, inside the row. For
    that case a row stands in one or two cells as wide as itself, and the span's
    start in one cell of each width. So a row of any length is copied three times at
    most. A span is copied for every cell it covers: let ``spans`` be the table
    with few and bounded intervals.
    """
    a = rows.select(F.col(on).alias("on"), row_ends[0].alias("lo"), row_ends[1].alias("hi"), F.struct(*rows.columns).alias("row")).where("lo <= hi")
    b = spans.select(F.col(on).alias("on"), span_ends[0].alias("first"), span_ends[1].alias("last"), F.struct(*spans.columns).alias("span")).where("first <= last")
    spot = lambda level, cell: F.struct(level.cast("int").alias("level"), cell.cast("long").alias("cell"))
    cells = lambda level, width, lo, hi: F.transform(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width)), lambda cell: spot(level, cell))
    width = lambda level: MINUTE_MS * F.pow(F.lit(2.0), level)

    point = F.lit(-1)
    level = F.least(F.greatest(F.ceil(F.log2((F.col("hi") - F.col("lo") + 1) / MINUTE_MS)), F.lit(0)), F.lit(LEVELS - 1))
    row_spots = F.concat(F.array(spot(point, F.floor(F.col("lo") / cell_ms))), cells(level, width(level), "lo", "hi"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda n: spot(n, F.floor(F.col("first") / width(n))))
    span_spots = F.concat(cells(point, F.lit(cell_ms), "first", "last"), starts)
    met = a.withColumn("spot", F.explode(row_spots)).join(b.withColumn("spot", F.explode(span_spots)), ["on", "spot"])
    inside = F.when(F.col("spot.level") < 0, F.col("lo").between(F.col("first"), F.col("last"))).otherwise((F.col("lo") < F.col("first")) & (F.col("first") <= F.col("hi")))
    return met.where(inside).select("row", "span")
