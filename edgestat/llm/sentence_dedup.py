"""Removal of passages that repeat across documents, by sliding sentence spans.

From every sentence, the shortest run of at least two sentences and
``min_words`` words is hashed, and likewise the shortest run that ends with
it. Two texts that share a passage of that size thus share runs that cover it
all. Sentences also end after the word with the smallest hash of any ``WINDOW``
words in a row without another end (winnowing). This cuts text without
punctuation, at the same places in every copy but for its outermost words, so
any shared passage of ``min_words + 4 * WINDOW - 3`` words holds a shared run.

Runs are matched across the corpus; sentences that lie in any but the
first occurrence of a repeated run are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import slices, written
from edgestat.llm.wordhash import runs_hash, spans_hash, utf8, words

MIN_SENTENCES = 2
WINDOW = 8
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _smallest(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest value of some ``WINDOW`` words in a row of
    its text; ``first`` holds each text's first word and the end."""
    if len(value) < WINDOW:
        return np.zeros(len(value), bool)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = np.lib.stride_tricks.sliding_window_view(value, WINDOW).min(1)
    least[row[: len(least)] != row[WINDOW - 1 :]] = 0
    edge = np.zeros(WINDOW - 1, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(np.r_[edge, least, edge], WINDOW).max(1) == value


def _sentences(column: pa.Array):
    """The bytes and row offsets, word starts and hashes, the first word of every
    sentence (plus the end), and each row's first sentence. A sentence ends at a
    word that ends with a full stop, exclamation or question mark or has the
    smallest hash around, where a repeated word gives way to another, at a line's end
    and at the text's end."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    word = spans_hash(data, starts, ends)
    breaks = np.zeros(len(starts) + 1, bool)
    if len(starts):
        lines = np.r_[0, np.cumsum(data == 10)]
        changes = word[:-1] != word[1:]
        changes[1:] &= word[:-2] == word[1:-1]
        heads = first[:-1]
        changes[heads[heads < len(changes)]] = False
        stops = _STOPS[data[ends - 1]]
        cuts = stops | _smallest(np.where(stops, np.uint64(0), word), first)
        breaks[1:-1] = changes | cuts[:-1] | (lines[starts[1:]] > lines[ends[:-1]])
    breaks[first] = True
    breaks[-1] = True
    heads = np.flatnonzero(breaks)
    return data, offsets, starts, word, heads, np.searchsorted(heads, first)


def _runs(min_words: int):
    """Per sentence, the hash and place of the shortest long enough run from it and to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, _, word, heads, rows = _sentences(batch.column("text"))
            if len(heads) < 2:
                continue
            sentence = np.arange(len(heads) - 1)
            row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            last = np.maximum(np.searchsorted(heads, heads[:-1] + min_words), sentence + MIN_SENTENCES)
            begin = np.minimum(np.searchsorted(heads, heads[1:] - min_words, side="right") - 1, sentence + 1 - MIN_SENTENCES)
            fits, fits_back = last <= rows[1:][row], begin >= rows[:-1][row]
            lo = np.r_[sentence[fits], begin[fits_back]]
            hi = np.r_[last[fits], sentence[fits_back] + 1]
            both = np.unique(lo * len(heads) + hi)
            lo, hi = both // len(heads), both % len(heads)
            value = runs_hash(word, heads[lo], heads[hi]).view(np.int64)
            of = row[lo]
            place = (lo - rows[of] << 32) | (hi - rows[of])
            yield pa.RecordBatch.from_arrays(
                [pa.array(value), batch.column("id").take(pa.array(of)), batch.column("text_hash").take(pa.array(of)), pa.array(place)],
                ["run", "id", "text_hash", "place"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the sentences that its ``places`` cover."""
    for batch in slices(batches, "text"):
        data, offsets, starts, _, heads, rows = _sentences(batch.column("text"))
        raw = data.tobytes()
        texts, removed = [], []
        for i, places in enumerate(batch.column("places").to_pylist()):
            lo, hi = int(offsets[i]), int(offsets[i + 1])
            gone = 0
            if places:
                place = np.array(places)
                count = int(rows[i + 1] - rows[i])
                cover = np.zeros(count + 1, np.int64)
                np.add.at(cover, place >> 32, 1)
                np.add.at(cover, place & 0xFFFFFFFF, -1)
                covered = np.cumsum(cover)[:-1] > 0
                gone = int(covered.sum())
                first = starts[heads[rows[i] : rows[i + 1]]]
                cuts = np.r_[first, hi]
                texts.append((raw[lo : cuts[0]] + b"".join(raw[cuts[k] : cuts[k + 1]] for k in np.flatnonzero(~covered))).decode())
            else:
                texts.append(raw[lo:hi].decode())
            removed.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["id", "text_hash", "text", "removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` with ``text_col`` freed of repeated passages, and
    ``removed_sentences`` (long) added, or replaced if there is one.

    A passage is a run of at least two sentences with ``min_words`` words or
    more; letter case (A-Z) and white space don't count. Its first occurrence,
    by id and then by place, stays; from all others every sentence goes, also
    from a second occurrence in the same text. Where that overlaps the first, only
    what lies behind the first goes.

    Null texts stay null, and texts without a repeated passage stay as they
    are, byte for byte. Null ids order last. Rows with equal ids and equal
    texts are one document and are cut alike. An empty table stays empty.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    texts = docs.where(F.col(text_col).isNotNull()).select(key.alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    runs = texts.mapInArrow(_runs(min_words), "run long, id long, text_hash long, place long")
    repeated = runs.groupBy("run").agg(F.count("*").alias("_n")).where("_n > 1").select("run")
    repeated = written(repeated, "repeats")
    found = written(runs.join(repeated, "run"), "repeated_runs")
    occurrence = F.struct("id", "text_hash", "place")
    first = found.groupBy("run").agg(F.min(occurrence).alias("first"))
    later = found.join(written(first, "first_runs"), "run").where(occurrence != F.col("first"))
    own = (F.col("id") == F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    end = F.col("place").bitwiseAND(0xFFFFFFFF)
    begin = F.least(end, F.greatest(F.shiftright("place", 32), F.when(own, F.col("first.place").bitwiseAND(0xFFFFFFFF))))
    later = later.withColumn("place", F.shiftleft(begin, 32).bitwiseOR(end))
    places = later.groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))

    cut = texts.join(places, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).mapInArrow(_cut, "id long, text_hash long, text string, removed long")
    cut = written(cut, "cut_texts").select(F.col("id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("text").alias("_cut_text"), "removed")
    same = (F.coalesce(docs[id_col].cast("long"), F.lit(2**63 - 1)) == cut["_cut_id"]) & (F.xxhash64(docs[text_col]) == cut["_cut_hash"])
    kept = [F.coalesce(cut["_cut_text"], docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_sentences"]
    return docs.join(cut, same, "left").select(*kept, F.coalesce(cut["removed"], F.lit(0)).cast("long").alias("removed_sentences"))
