"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

``ROTATIONS`` rotations are learned on a bounded sample (iterative
quantisation: each alternates between codes and the rotation that fits them
best); the signs of a rotated vector are its code. A code is cut into bytes and
each byte is indexed. Two codes within a Hamming radius r agree in some byte
up to r // (number of bytes) bits (pigeonhole), so probing the bytes within
that many bits finds every code within the radius. These are ranked by exact
distance. The radius is the one that holds ``COVERED`` of the true neighbours
in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgestat.llm.frames import written
from edgestat.llm.vectors import matrix, sizes, usable

SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 200
ROTATIONS, ROUNDS = 4, 15
COVERED = 0.98
# Rows of the index that a task holds at once. Each row is in one block, and every query meets all blocks.
INDEX_BLOCK = 65_536
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


class Codes:
    """Learned rotations, and the radius that covers true neighbours."""

    def __init__(self, sample: np.ndarray, k: int):
        rng = np.random.default_rng(11)
        size = sample.shape[1]
        self.mean = sample.mean(0) if len(sample) else np.zeros(size)
        centred = sample - self.mean
        rotations = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
            for _ in range(ROUNDS if len(sample) else 0):
                u, _, v = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
                rotation = (u @ v).T
            rotations.append(rotation)
        self.rotation = np.concatenate(rotations, axis=1)
        codes = self(sample)
        distances = [np.zeros(1, np.int64)]
        for i in range(min(SAMPLE_QUERIES, len(sample))):
            true = np.argsort(((sample - sample[i]) ** 2).sum(1))[: k + 1]
            distances.append(_BITS[codes[true] ^ codes[i]].sum(1, dtype=np.int64))
        self.radius = int(np.quantile(np.concatenate(distances), COVERED))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits((x - self.mean) @ self.rotation > 0, axis=1)


def _probe(index: list[tuple[np.ndarray, np.ndarray]], code: np.ndarray, errors: int, rows: int) -> np.ndarray:
    """Rows with a byte within ``errors`` bits of the code's, from the byte lists."""
    hit = np.zeros(rows, bool)
    for byte, (order, sizes) in zip(code, index):
        hit[order[np.repeat(_APART[byte] <= errors, sizes)]] = True
    return np.flatnonzero(hit)


class Block:
    """One block of the index: its vectors, their codes and the rows of each byte value."""

    def __init__(self, codes: Codes, rows: pa.Table, size: int):
        self.codes, self.size = codes, size
        self.vectors, self.row, self.id = matrix(rows.column("vector"), size), rows.column("row").to_numpy(), rows.column("id").to_numpy()
        self.stored = codes(self.vectors)
        self.bytes = [(np.argsort(b, kind="stable"), np.bincount(b, minlength=256)) for b in self.stored.T]

    def search(self, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Each query's ``k`` nearest rows of the block. A wider radius is tried while too few are found."""
        x, rows = matrix(asked.column("vector"), self.size), asked.column("row").to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query, query_row, code in zip(x, rows, self.codes(x)):
            radius = self.codes.radius
            while True:
                near = _probe(self.bytes, code, radius // len(self.bytes), len(self.row))
                near = near[_BITS[self.stored[near] ^ code].sum(1, dtype=np.int64) <= radius]
                near = near[self.row[near] != query_row]
                if len(near) >= k or radius >= 8 * len(self.bytes):
                    break
                radius = min(radius + len(self.bytes), 8 * len(self.bytes))
            score = np.sqrt(((self.vectors[near] - query) ** 2).sum(1))
            best = np.arange(len(near)) if len(near) <= k else np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
            best = best[np.lexsort((self.id[near[best]], score[best]))][:k]
            out.append((np.full(len(best), query_row), self.row[near[best]], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in map(np.concatenate, zip(*out))], ["query_row", "row", "score"])


def _search(codes: Codes, size: int, k: int):
    """Holds one block at a time; its queries come after its rows and stream past."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            of, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(of) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(of)]):
                if lo == hi:
                    continue
                part = batch.slice(int(lo), int(hi - lo))
                if of[lo] != number:
                    number, held, block = of[lo], [], None
                if not asks[lo]:
                    held.append(part)
                elif held or block:
                    block = block or Block(codes, pa.Table.from_batches(held), size)
                    held = []
                    yield block.search(part, k)

    return run


def _found(rows: DataFrame, size: int, k: int, sample_rows: int) -> DataFrame:
    """The neighbours (``query_row``, ``row``, ``score``) among vectors of one length."""
    sample = matrix(rows.orderBy(F.xxhash64("id"), "row").limit(sample_rows).select("vector").toArrow().column("vector"), size)
    codes = Codes(sample, k)

    blocks = -(-rows.count() // INDEX_BLOCK) or 1
    base = rows.select("row", "id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
    asked = rows.where("asks").select("row", "id", "vector", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    return base.union(asked).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(_search(codes, size, k), "query_row long, row long, score double")


def nearest(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row where the expression ``queries`` is true, its up to ``k``
    nearest other rows found: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the Euclidean distance in double precision. Ties go to the smaller id.

    Rows with a null id, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part. Vectors are neighbours only of vectors of
    their own length. Repeated rows are neighbours of each other at distance 0. A query
    with fewer than ``k`` others gets them all. The rotations are learned on
    ``sample_rows`` rows of each length at most, taken in a hashed order of ids. An
    empty table gives an empty result.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    rows = written(rows, "vectors")
    found = reduce(DataFrame.union, (_found(rows.where(F.size("vector") == size), size, k, sample_rows) for size in sizes(rows, "vector") or [1]))

    ids = rows.select("row", "id")
    named = found.join(ids, "row").join(ids.select(F.col("row").alias("query_row"), F.col("id").alias("query_id")), "query_row")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "id", "row"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
