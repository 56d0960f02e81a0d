"""Quality rules for documents, by the share of their text that repeats itself.

Rolling hashes of word windows of several lengths, and of lines, find what
occurs more than once in a document; the characters inside the repetitions,
counted once however many windows overlap, are held against limits. A window
can only repeat where its shorter beginnings do, so each length looks only
where the one before found something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import slices
from edgestat.llm.wordhash import mix, runs_hash, spans_hash, utf8, words

MIN_WORDS = 20
WINDOW, WINDOW_PERCENT = 8, 30
# The largest share of a text's word characters, in percent, that may lie in
# repetitions of so many words, and in repeated lines. A short text may repeat
# one of its lines once without harm, so no limit is below a fifth.
NGRAM_PERCENT = {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
LINE_PERCENT = 20
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _again(value: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    ordered = np.sort(value)
    more = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(more):
        return np.zeros(len(value), bool)
    return more[np.minimum(np.searchsorted(more, value), len(more) - 1)] == value


def _later(value: np.ndarray) -> np.ndarray:
    """True where a value has occurred before."""
    later = np.ones(len(value), bool)
    later[np.unique(value, return_index=True)[1]] = False
    return later


def _covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Positions inside any window of ``width`` from one of the starts."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8(column)
    rows = len(offsets) - 1
    letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    starts, ends, first = words(data, offsets)
    count = np.diff(first)
    row = np.repeat(np.arange(rows), count)
    chars = letters[ends] - letters[starts]
    per_row = lambda at, weight=None: np.bincount(at, weight, minlength=rows).astype(np.int64)
    own = mix(np.arange(1, rows + 1, dtype=np.uint64))
    out = {"n_words": count, "word_chars": per_row(row, chars)}
    out["n_symbols"] = np.diff(np.r_[0, np.cumsum(_SYMBOL[data])][offsets])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    line_ends = np.sort(np.r_[breaks, offsets[1:]])
    line_row = np.repeat(np.arange(rows), 1 + np.diff(np.searchsorted(breaks, offsets)))
    at = np.r_[0, np.cumsum(chars)]
    inside = at[np.searchsorted(starts, line_ends)] - at[np.searchsorted(starts, line_starts)]
    full = inside > 0
    line = spans_hash(data, line_starts[full], line_ends[full], fold=False) ^ own[line_row[full]]
    later = _later(line)
    out["n_dup_lines"] = per_row(line_row[full][later])
    out["dup_line_chars"] = per_row(line_row[full][later], inside[full][later])

    word = spans_hash(data, starts, ends, fold=False)
    begin = np.arange(len(word))
    for width in sorted({*NGRAM_PERCENT, WINDOW}):
        begin = begin[begin + width <= first[1:][row[begin]]]
        window = runs_hash(word, begin, begin + width) ^ own[row[begin]]
        again = _again(window)
        begin, window = begin[again], window[again]
        if width == WINDOW:
            out["n_repeat_words"] = per_row(row[_covered(len(word), begin, width)])
        if width in NGRAM_PERCENT:
            inside = _covered(len(word), begin[_later(window)], width)
            out[f"dup_{width}gram_chars"] = per_row(row[inside], chars[inside])
    return out


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words`` (split at ASCII white space),
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in ``WINDOW``-word
    windows that occur twice or more), ``base_failed``, ``kept``, and the
    characters in repeated lines and word windows.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``WINDOW_PERCENT`` percent of them in repeated windows. Others are kept if the
    characters in repetitions (without the first occurrence) stay within
    ``NGRAM_PERCENT`` for each window length and ``LINE_PERCENT`` for lines.

    Null and blank texts have no words and fail. Repeated rows are judged one by
    one, null ids stay null, other columns are ignored, and an empty table gives
    an empty result.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"dup_{n}gram_chars" for n in NGRAM_PERCENT)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(found[name], pa.int64()) for name in measures)], ["id", *measures])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    measured = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in measures))
    share = lambda part, percent, whole="word_chars": 100 * F.col(part) > percent * F.col(whole)
    repetitive = share("dup_line_chars", LINE_PERCENT)
    for width, percent in NGRAM_PERCENT.items():
        repetitive |= share(f"dup_{width}gram_chars", percent)
    failed = (F.col("n_words") < MIN_WORDS) | share("n_repeat_words", WINDOW_PERCENT, "n_words")
    return measured.select(F.col("id").alias(id_col), *measures[:5], failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), *measures[5:])
