"""Importance resampling of documents towards a target distribution.

Words and word pairs are hashed to ``BUCKETS`` buckets. A bucket's gain is the
log ratio of its share in the target texts to its share in all documents, in
whole thousandths. A document's weight is the mean gain of its features, and
adding a Gumbel-distributed number drawn from its id turns "the highest scores"
into a weighted draw without replacement.

Weights are sums over bit planes: plane i of a document has a bit for every
bucket whose count has bit i, the gains have such planes for either sign, and the
number of bits that two planes share counts 2^(i+j) times. All of it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import slices, written

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
DOCS_AT_ONCE = 256
# ASCII letters in lower case, digits and all other characters' bytes; the rest separates words.
_WORDS = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))


def feature_buckets(text: str) -> np.ndarray:
    """The bucket of every word and of every two consecutive words, repeats included."""
    words = text.encode().translate(_WORDS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.array([*single, *pairs], np.int64) % BUCKETS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in slices(batches, "text"):
        for at in range(0, part.num_rows, DOCS_AT_ONCE):
            batch = part.slice(at, DOCS_AT_ONCE)
            yield batch, [feature_buckets(text) for text in batch.column("text").to_pylist()]


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, found in _texts(batches):
            total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares, in thousandths, rounded down."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def bit_planes(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Per bit of the non-negative values, from the lowest: a plane with a row of
    bits over all buckets for each of ``rows``."""
    width = -(-BUCKETS // 64) * 64
    planes = np.zeros((int(value.max(initial=0)).bit_length(), rows, width // 64), np.uint64)
    for i, plane in enumerate(planes):
        bits = np.zeros(rows * width, np.uint8)
        bits[(row * width + bucket)[(value >> i & 1) > 0]] = 1
        plane[:] = np.packbits(bits).view(np.uint64).reshape(rows, -1)
    return planes


def gain_sums(counts: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """The sum of count times gain for each row of the planes ``counts``. ``gain``
    holds a row for the positive gains and one for the negative."""
    total = np.zeros(counts.shape[1], np.int64)
    for i, own in enumerate(counts):
        for j, (plus, minus) in enumerate(gain):
            shared = np.bitwise_count(own & plus).sum(1, dtype=np.int64) - np.bitwise_count(own & minus).sum(1, dtype=np.int64)
            total += shared << i + j
    return total


def _weigh(gain: np.ndarray):
    """Per document: its words, features and mean gain, rounded down."""
    bucket = np.arange(BUCKETS)
    gain_planes = bit_planes((gain < 0).astype(np.int64), bucket, np.abs(gain), 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _texts(batches):
            features = np.array([len(x) for x in found])
            at, count = np.unique(np.repeat(np.arange(len(found)) * BUCKETS, features) + np.concatenate(found), return_counts=True)
            weight = gain_sums(bit_planes(at // BUCKETS, at % BUCKETS, count, len(found)), gain_planes) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array((features + 1) // 2), pa.array(features), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text", percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """One row per input row: the id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``MIN_WORDS`` words, ``percent`` percent (rounded
    down) are drawn: those with the highest scores, ties to the smaller id. ``rank`` counts
    them from 1 and is null for all others. Words are runs of ASCII letters (A-Z
    lower-cased), digits and non-ASCII characters. The same id draws the same number under a seed.

    Null texts have no features and weigh 0. A null id counts as an empty one in
    the draw and orders last. Repeated rows are drawn one by one. Other columns are ignored,
    an empty target weighs all buckets alike but for their own counts, and an
    empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).alias("id"), text(text_col))
    gain = gains(_bucket_counts(rows.select("text")), _bucket_counts(target.select(text(target_col))))
    weighed = rows.mapInArrow(_weigh(gain), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    # In the order of scores over all partitions, a row's rank is its place in its partition plus the sizes of those before.
    ordered = weighed.withColumn("score", score).withColumn("able", F.col("n_words") >= MIN_WORDS)
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features"), F.asc("weight")]
    placed = written(ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "scored")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("able").alias("able")).orderBy("part").collect()
    before = np.r_[0, np.cumsum([r["n"] for r in sizes], dtype=np.int64)].tolist()
    quota = percent * sum(r["able"] for r in sizes) // 100
    starts = placed.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= quota, rank).alias("rank"))
