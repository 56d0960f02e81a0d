"""How far the sources of a language differ in their words.

Counting terms is a sort of pointers: in each batch of texts the start of every
word points into the Arrow buffer, the pointers are sorted by their words eight
bytes at a time (only runs that still tie and have bytes left go on to the next
eight), and each run of equal words yields its count and its documents for every
source in it. The rest is integer arithmetic on the summed counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgestat.llm.frames import slices, written
from edgestat.llm.wordhash import utf8

SHARD_BYTES = 4 << 20
MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
_LETTER = np.zeros(256, np.int8)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Keeps the first n of a key's eight bytes.
_FIRST = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every run of letters; none crosses a row's end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _LETTER[data]
    steps = np.diff(inside)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(inside[cuts] & inside[cuts + 1]) > 0]
    starts, ends = (np.r_[np.flatnonzero(steps == step), cuts] for step in (1, -1))
    return (np.sort(starts), np.sort(ends)) if len(cuts) else (starts, ends)


def sorted_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the words (equal ones stay as they came), and whether
    a new word begins at each place of it."""
    eight = np.ndarray(len(data) + 1, ">u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    order = np.arange(len(starts))
    begins = np.arange(len(starts)) == 0
    places, depth = order.copy(), 0
    while len(places):
        word = order[places]
        left = ends[word] - starts[word] - depth
        key = eight[np.minimum(starts[word] + depth, len(data))].astype(np.uint64) & _FIRST[np.clip(left, 0, 8)]
        run = np.cumsum(begins[places])
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[places] = word[by]
        key, run = key[by], run[by]
        new = np.r_[True, (key[1:] != key[:-1]) | (run[1:] != run[:-1])]
        begins[places] = new
        run = np.cumsum(new) - 1
        places = places[((np.bincount(run) > 1) & (np.bincount(run, left[by] > 8) > 0))[run]]
        depth += 8
    return order, begins


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an Arrow text column."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: each term's count and documents in every language and source."""
    for shard in slices(batches, "text", SHARD_BYTES):
        # With the rows in the order of their groups, each group is in one piece in a run of equal words.
        lang, source = (pc.dictionary_encode(shard.column(c)).indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
        order = np.lexsort((source, lang))
        shard, group = shard.take(pa.array(order)), np.cumsum(np.r_[0, (np.diff(lang[order]) != 0) | (np.diff(source[order]) != 0)])
        data, offsets = utf8(shard.column("text"))
        data = _LOWER[data]
        starts, ends = word_pointers(data, offsets)
        order, new = sorted_pointers(data, starts, ends)
        doc = np.searchsorted(offsets, starts, side="right")[order] - 1
        first = np.flatnonzero(new | np.r_[True, np.diff(group[doc]) != 0][: len(new)])
        new_doc = np.r_[True, np.diff(doc) != 0][: len(new)]
        new_doc[first] = True
        docs = np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else first
        rows = pa.array(doc[first])
        yield pa.RecordBatch.from_arrays(
            [shard.column("lang").take(rows), shard.column("source").take(rows), _texts(data, starts[order[first]], ends[order[first]]), pa.array(np.diff(np.r_[first, len(doc)])), pa.array(docs)],
            ["lang", "source", "term", "count", "docs"],
        )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all counts, in whole billionths plus one."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)"), (total + 2 * terms).cast("decimal(19,0)")) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and language: the divergence of each pair of sources, summed over the terms."""
    for batch in batches:
        langs = pc.dictionary_encode(batch.column("lang"))
        code = langs.indices.to_numpy()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.column("shares").filter(pa.array(code == i))
            shares = part.flatten().to_numpy().reshape(len(part), -1)
            for a in range(shares.shape[1] - 1):
                p, q = shares[:, a : a + 1], shares[:, a + 1 :]
                value = ((p - q) * (p - q) // (p + q)).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), pa.array([a] * len(value), pa.int32()), pa.array(np.arange(a + 1, shares.shape[1], dtype=np.int32)), pa.array(value)], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS) -> DataFrame:
    """How each source's words differ from its language's other sources: ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters (A-Z lower-cased) and other non-ASCII characters. A language keeps
    those in at least ``min_docs`` of its documents. A term's share p in a group
    is 1 + floor(10^9 (count + 2) / (total + 2 terms)); two shares differ by
    floor((p - q)^2 / (p + q)).

    Part ``pair``: ``item`` is another source, ``value`` the sum over all kept
    terms. Part ``term``: ``item`` is a term more frequent in the source than in
    the whole language, ``value`` its difference; the ``TOP_TERMS`` largest.
    Ranks count from 1, ties go by the item's bytes.

    Null texts, languages and sources count as empty ones. A source without terms
    has pairs too; where a language keeps no terms they are 0. Repeated rows
    count as documents of their own, other columns are ignored, and an empty
    table gives an empty result.
    """
    named = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = docs.select(named(lang_col, "lang"), named(source_col, "source"), named(text_col, "text"))
    found = rows.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    counts = found.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("by_source"))
    kept = written(terms.where(F.col("docs") >= min_docs).drop("docs"), "kept_terms")

    totals = kept.select("lang", F.explode("by_source").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("s"))
    sources = sources.groupBy("lang").agg(F.array_sort(F.collect_list("s")).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    langs = written(sources.join(sizes, "lang", "left"), "sources")

    count = lambda source: F.coalesce(F.element_at("by_source", source), F.lit(0))
    share = lambda s: _share(count(s["source"]), s["total"], F.col("terms"))
    shared = kept.join(langs, "lang").select("lang", "term", "by_source", "sources", F.transform("sources", share).alias("shares"), _share(F.col("count"), F.col("lang_total"), F.col("terms")).alias("q"))

    sums = shared.select("lang", "shares").mapInArrow(_pair_sums, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "b", "a", "value"))
    listed = langs.select("lang", F.posexplode("sources").alias("a", "s"), "sources").select("lang", "a", F.col("s.source").alias("source"), F.posexplode("sources").alias("b", "s"))
    pairs = listed.where("a != b").join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), F.col("s.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    p, q = F.col("p"), F.col("q")
    own = shared.select("lang", "term", "by_source", "q", F.explode(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("p"))).alias("s")).select("lang", "term", "q", "s.*", F.element_at("by_source", F.col("s.source")).alias("count"))
    marked = own.where((F.col("count") > 0) & (p > q)).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).union(top)
