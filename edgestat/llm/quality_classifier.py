"""Document quality by hierarchical empirical Bayes.

A logistic model of text statistics gives each document its own evidence. Its
host and the path below it give a prior: the mean quality of their documents,
shrunk toward the level above by as much as the spread between sites warrants,
so that a site with few documents follows the corpus. Evidence and prior are
combined as log-odds.

The model is fitted on a bounded sample of labelled documents; host and path
priors are aggregated over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import slices, written
from edgestat.llm.wordhash import mix, spans_hash, utf8, words

SAMPLE_DOCS = 20_000
WORD_LIST = 2_000
MIN_WORD_DOCS = 10
MIN_WEIGHT = 1.0
PSEUDO_WORDS = 10.0
STEM_BYTES = (4, 6, 8)
SHORT_TEXT = 20
STATISTICS = 12


def _distinct_words(column: pa.Array):
    """Byte statistics' inputs, each row's distinct words with their counts, and
    the terms of these words: the words themselves and their first
    ``STEM_BYTES`` bytes, which inflected forms share."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    value = spans_hash(data, starts, ends)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    head = np.ones(len(value), bool)
    head[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(head)
    value, row, begin = value[at], row[at], starts[order[at]]
    size = ends[order[at]] - begin
    long = [np.flatnonzero(size >= n) for n in STEM_BYTES]
    stem_starts = np.concatenate([begin[i] for i in long])
    stem_sizes = np.repeat(STEM_BYTES, [len(i) for i in long])
    stems = mix(spans_hash(data, stem_starts, stem_starts + stem_sizes))
    terms = np.r_[value, stems], np.concatenate([row, *(row[i] for i in long)])
    return data, offsets, starts, ends, first, row, np.diff(np.r_[at, len(order)]), *terms


def _kinds() -> np.ndarray:
    """Byte classes: 1 upper case, 2 digit, 3 full stop and the like, 4 comma, 5 other sign."""
    kind = np.zeros(256, np.int64)
    kind[33:127] = 5
    kind[97:123] = 0
    kind[65:91] = 1
    kind[48:58] = 2
    kind[list(b".?")] = 3
    kind[list(b",;:'-")] = 4
    return kind


_KIND = _kinds()


def statistics(column: pa.Array, listed: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text. ``listed`` are hashes of terms in
    ascending order with a ``weight`` each, the terms that mark unfit texts.
    What counts is their weight per distinct word, as any long text holds a few."""
    data, offsets, starts, ends, first, row, count, term, term_row = _distinct_words(column)
    n = len(column)
    size = np.maximum(np.diff(offsets), 1)
    total = np.maximum(np.diff(first), 1)
    of = np.repeat(np.arange(n), np.diff(offsets))
    shares = np.bincount(of * 6 + _KIND[data], minlength=6 * n).reshape(n, 6) / size[:, None]
    length = np.bincount(np.repeat(np.arange(n), np.diff(first)), ends - starts, n) / total
    different = np.bincount(row, minlength=n)
    repeats = np.bincount(row, (count / total[row]) ** 2, n)
    marks = np.zeros(n)
    if len(listed):
        spot = np.minimum(np.searchsorted(listed, term), len(listed) - 1)
        marks = np.bincount(term_row, np.where(listed[spot] == term, weight[spot], 0), n) / (different + SHORT_TEXT)
    lines = np.bincount(of, data == 10, n) / total
    return np.c_[np.sqrt(shares[:, 1:]), np.log(total), np.log(length + 1), different / total, np.sqrt(repeats), np.sqrt(marks), np.sqrt(lines), np.diff(first) == 0]


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms, with the number of its distinct words that have them."""
    for batch in slices(batches, "text"):
        *_, term, row = _distinct_words(batch.column("text"))
        order = np.lexsort((term, row))
        term, row = term[order], row[order]
        at = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])][: len(term)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(term[at].view(np.int64)), batch.column("good").take(pa.array(row[at])), pa.array(np.diff(np.r_[at, len(term)]))], ["term", "good", "words"]
        )


def _statistic_rows(listed: np.ndarray, weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = statistics(batch.column("text"), listed, weight)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(x))], ["good", "x"])

    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the intercept last) of a ridge-penalised logistic regression, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class QualityModel:
    """The fitted text model: marked terms, scaling and logistic weights."""

    def __init__(self, listed: np.ndarray, weight: np.ndarray, mean: np.ndarray, scale: np.ndarray, coefficients: np.ndarray):
        self.listed, self.weight, self.mean, self.scale, self.coefficients = listed, weight, mean, scale, coefficients

    def log_odds(self, column: pa.Array) -> np.ndarray:
        x = (statistics(column, self.listed, self.weight) - self.mean) / self.scale
        return np.clip(x @ self.coefficients[:-1] + self.coefficients[-1], -12, 12)


def fit(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the text model on up to ``sample_docs`` labelled documents, taken in a hashed order of ids.

    ``good`` is a boolean expression over ``labels``; rows for which it is null
    are left out. Without labelled documents of both classes every document gets log-odds 0.
    """
    sample = labels.select(F.col(id_col).alias("_id"), good.alias("good")).dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(sample_docs)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = written(texts.join(F.broadcast(sample), "_id").select("good", "text"), "labelled")
    sizes = {r["good"]: r["count"] for r in texts.groupBy("good").count().collect()}
    n_good, n_bad = sizes.get(True, 0), sizes.get(False, 0)
    if not n_good or not n_bad:
        return QualityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(STATISTICS + 1))
    found = texts.mapInArrow(_term_rows, "term long, good boolean, words long")
    words_in = lambda good: F.sum(F.when(F.col("good") == good, F.col("words")).otherwise(0))
    terms = written(found.groupBy("term").agg(words_in(True).alias("g"), words_in(False).alias("b"), F.count("*").alias("docs")), "terms")
    g, b = terms.agg(F.sum("g"), F.sum("b")).first()
    share = ((b or 0) + 1) / ((g or 0) + (b or 0) + 2)
    odds = F.log((F.col("b") + PSEUDO_WORDS * share) / (F.col("g") + PSEUDO_WORDS * (1 - share))) - float(np.log(share / (1 - share)))
    marked = terms.where(F.col("docs") >= MIN_WORD_DOCS).select("term", odds.alias("weight")).where(F.col("weight") > MIN_WEIGHT).orderBy(F.desc("weight"), "term").limit(WORD_LIST).collect()
    listed = np.array([r["term"] for r in marked], np.int64).view(np.uint64)
    order = np.argsort(listed)
    listed, weight = listed[order], np.array([r["weight"] for r in marked])[order]
    rows = texts.mapInArrow(_statistic_rows(listed, weight), "good boolean, x array<double>").toArrow()
    x = np.array(rows.column("x").to_pylist())
    mean, scale = x.mean(0), x.std(0) + 1e-6
    return QualityModel(listed, weight, mean, scale, fit_logistic((x - mean) / scale, rows.column("good").to_numpy(zero_copy_only=False).astype(float)))


def _shrunk(scores: DataFrame, levels: list[str], above: str, name: str) -> DataFrame:
    """Per value of ``levels``, the mean score shrunk toward the column ``above``.

    The weight of the level above, in documents, is the ratio of the variance
    within sites to that between them, estimated by moments over all sites.
    """
    sites = written(scores.groupBy(*levels).agg(F.count("*").alias("n"), F.avg("p").alias("m"), F.coalesce(F.var_pop("p"), F.lit(0.0)).alias("v"), F.first(above).alias("up")), "sites")
    t = sites.agg(F.sum("n"), F.count("*"), F.sum(F.col("n") * F.col("v")), F.sum(F.col("n") * F.pow(F.col("m") - F.col("up"), 2)), F.sum(F.pow(F.col("n").cast("double"), 2))).first()
    docs, groups, inside, outside, squares = (float(v or 0) for v in t)
    within = max(inside / max(docs - groups, 1), 1e-6)
    between = max((outside - groups * within) / max(docs - squares / max(docs, 1), 1), 1e-6)
    weight = within / between
    return sites.select(*levels, ((F.col("n") * F.col("m") + weight * F.col("up")) / (F.col("n") + weight)).alias(name))


def quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per input row: id, ``text_hash``, ``evidence`` (the text's own
    log-odds of being good), ``host_prior``, ``path_prior``, ``quality`` (the
    combined probability) and ``kept`` (``quality`` >= ``threshold``).

    ``host`` and ``path`` are expressions over ``docs``; nulls form a site of
    their own. Null texts count as empty. Repeated rows each count.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rest = [batch.column(c) for c in ("id", "text_hash", "host", "path")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(model.log_odds(batch.column("text")))], ["id", "text_hash", "host", "path", "evidence"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), text.alias("text"))
    scores = written(rows.mapInArrow(score, "id long, text_hash long, host string, path string, evidence double"), "evidence")
    probability = lambda z: 1 / (1 + F.exp(-z))
    scores = scores.withColumn("p", probability(F.col("evidence")))
    overall = scores.agg(F.avg("p")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3)
    hosts = _shrunk(scores.withColumn("_all", F.lit(overall)), ["host"], "_all", "host_prior")
    paths = _shrunk(scores.join(hosts, "host"), ["host", "path"], "host_prior", "path_prior")
    bounded = F.least(F.greatest("path_prior", F.lit(1e-3)), F.lit(1 - 1e-3))
    combined = F.col("evidence") + F.log(bounded / (1 - bounded)) - float(np.log(overall / (1 - overall)))
    joined = scores.join(hosts, "host").join(paths, ["host", "path"]).withColumn("quality", probability(combined))
    return joined.select(F.col("id").alias(id_col), "text_hash", "evidence", "host_prior", "path_prior", "quality", (F.col("quality") >= threshold).alias("kept"))
