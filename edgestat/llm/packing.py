"""Packing of tokenised documents into fixed-length sequences by bin completion.

Only piece lengths matter to a packing, and there are at most ``capacity`` of
them, so the search (see :mod:`edgestat.llm.bins`) runs on a histogram. Pieces
are then numbered within their length and take their places in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.llm.bins import pack_bins
from edgestat.llm.frames import slices, written
from edgestat.llm.tokens import byte_bpe

NUMBERING_BUCKETS = 1_024


class Placement:
    """Where the n-th piece of each length goes."""

    def __init__(self, bins: list[tuple[int, list[int]]]):
        rows, taken, sequence = [], {}, 0
        for times, filling in bins:
            offset = 0
            for length in sorted(set(filling), reverse=True):
                copies = filling.count(length)
                first = taken.get(length, 0)
                rows.append((length, first, copies, sequence, offset))
                taken[length] = first + times * copies
                offset += length * copies
            sequence += times
        rows.sort()
        self.length, self.first, self.copies, self.sequence, self.offset = np.array(rows or [(0, 0, 1, 0, 0)], np.int64).T

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it."""
        key = self.length.astype(np.float64) * 2.0**40 + self.first
        at = np.searchsorted(key, length * 2.0**40 + number, side="right") - 1
        nth = number - self.first[at]
        return self.sequence[at] + nth // self.copies[at], self.offset[at] + nth % self.copies[at] * length


def _pieces(vocabulary: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(vocabulary)
        for batch in slices(batches, "text"):
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                raw = ids.tobytes()
                rows += [(row, piece, lo, hi - lo, zlib.crc32(raw[4 * lo : 4 * hi])) for piece, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("text_hash").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["id", "text_hash", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, its place in that sequence. Sequences hold at most ``capacity``
    ids without gaps.

    A document is its text's byte-level BPE ids and ``end_id``. Only documents
    above ``capacity`` are cut; the first piece takes the remainder. Null and
    empty texts are the end id alone. Repeated rows are packed one by one. An
    empty table gives no pieces. ``tokenizer_dir`` holds the vocabulary
    (default: the environment variable TOKENIZER_DIR).
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, text_hash long, piece int, start long, length long, ids_crc32 long"
    pieces = written(rows.mapInArrow(_pieces(vocabulary, end_id, capacity), schema), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = Placement(pack_bins(histogram, capacity))

    # Number the pieces of each length: within hashed buckets, plus the sizes of the buckets before.
    order = ["id", "text_hash", "piece"]
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)))
    buckets = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    numbered = pieces.withColumn("nth", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order)) - 1)
    numbered = numbered.join(buckets.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    numbered = numbered.select("id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("number"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = place(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = [id_col, "piece", "start", "length", "ids_crc32"]
    return numbered.mapInArrow(placed, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
