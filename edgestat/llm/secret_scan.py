"""Secret scanning with fixed rules and character Markov models, in Spark SQL.

Three rules find assigned credentials, access keys and long hexadecimal
strings. What they find labels the corpus' long tokens: rule matches are
samples of random strings, tokens of letters alone are samples of ordinary
identifiers. Character-bigram models are counted from the samples, one of
identifiers and one of random strings for each alphabet that keys are written
in, and every other long token whose log-likelihood ratio favours a random
model is reported as well (kind ``random``).

Each model starts from a prior, so that kinds of strings without samples are
judged too: random strings use their alphabet evenly, identifiers keep to
letters of one case, digits or signs for long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgestat.llm.frames import written

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}", "random": r"[A-Za-z0-9+/_=-]{20,}"}
# Hexadecimal digits, base 32, capitals or small letters with digits, and both base 64 forms; padding tells nothing.
ALPHABETS = {"0-9a-f": 16, "0-9A-F": 16, "A-Z2-7": 32, "A-Z0-9": 36, "a-z0-9": 36, "A-Za-z0-9+/_-": 66}
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CLASSES = {"[A-Z]": 26, "[a-z]": 26, "[0-9]": 10, "[+/_-]": 4}
CLASS_CHANGE = 0.01
LETTERS = "^[A-Za-z_-]+$"
BACKOFF = 20.0
EVEN_BACKOFF = 10.0
MIN_RATIO = 1.0


def _pieces(text: Column, kind: int) -> Column:
    """The matches of a kind in order, each with the length of the text before
    it since the last match. Texts without a match cost one search."""
    pattern = PATTERNS[KINDS[kind]]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"))
    found = F.transform(
        pairs, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), F.char_length(x["before"]).cast("long").alias("gap"), x["match"].alias("match"))
    )
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["match"].isNotNull())).otherwise(F.array())


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match (``row``, ``id``, ``kind``, ``start``, ``end``, ``match``), in
    code points; a text without any has one row
    with a null kind, and so has an assignment of too short a value."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.concat(*(_pieces(F.col("text"), k) for k in range(len(KINDS))))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    spans = rows.select("row", "id", F.xxhash64("text").alias("text_hash"), F.explode_outer(found).alias("m")).select("row", "id", "text_hash", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.char_length("match")).over(before)
    spans = spans.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("match"))
    spans = spans.withColumn("value", F.when(F.col("kind") == 0, F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match")))
    kind = F.when((F.col("kind") > 0) | (F.char_length("value") >= MIN_ASSIGNED), F.col("kind"))
    return spans.select("row", "id", "text_hash", kind.alias("kind"), "start", "end", "match", "value")


def _bigrams(tokens: DataFrame, token: str) -> DataFrame:
    at = F.explode(F.sequence(F.lit(1), F.char_length(token) - 1))
    return tokens.where(F.char_length(token) > 1).withColumn("_at", at).withColumn("pair", F.expr(f"substring({token}, _at, 2)")).drop("_at")


def bigram_model(samples: DataFrame) -> DataFrame:
    """``samples(token, random)`` to ``(pair, ratios)`` for every pair of token
    characters: per alphabet, the log of how much more likely its random strings
    continue the first with the second than identifiers do, and minus infinity
    for pairs outside the alphabet.

    A random sample counts for the first alphabet that holds it. Identifiers lean
    on their prior by ``BACKOFF`` observations of each character, random strings
    by ``EVEN_BACKOFF`` of each pair, as a few samples leave most pairs unseen.
    """
    alphabet = F.coalesce(*(F.when(F.col("token").rlike(f"^[{a}]+=*$"), i) for i, a in enumerate(ALPHABETS)))
    pairs = _bigrams(samples.withColumn("alphabet", F.when(F.col("random"), alphabet)), "token")
    counts = pairs.groupBy("pair").agg(F.count_if(~F.col("random")).alias("word"), *(F.count_if(F.col("alphabet") == i).alias(f"random_{i}") for i in range(len(ALPHABETS))))
    characters = F.explode(F.array(*map(F.lit, CHARACTERS)))
    grid = samples.sparkSession.range(1).select(characters.alias("a")).select("a", characters.alias("b"))
    grid = grid.withColumn("pair", F.concat("a", "b")).join(F.broadcast(counts), "pair", "left").fillna(0)

    def log_share(n: str, prior: Column, weight: float) -> Column:
        return F.log((F.col(n) + weight * prior) / (F.sum(n).over(Window.partitionBy("a")) + weight))

    kept = 1 - CLASS_CHANGE * (len(CLASSES) - 1)
    ordinary = F.coalesce(*(F.when(F.col("b").rlike(c), F.when(F.col("a").rlike(c), kept).otherwise(CLASS_CHANGE) / size) for c, size in CLASSES.items()))
    word = log_share("word", ordinary, BACKOFF)
    ratios = (F.when(F.col("pair").rlike(f"^[{a}]{{2}}$"), log_share(f"random_{i}", F.lit(1 / size), EVEN_BACKOFF * size) - word).otherwise(float("-inf")) for i, (a, size) in enumerate(ALPHABETS.items()))
    return grid.select("pair", F.array(*ratios).alias("ratios"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``text_hash`` (xxhash64 of the text) and
    ``found``, its spans ordered by start and kind: an array of
    (start, kind_no, end, kind), places in code points, end exclusive.

    Rules, leftmost and non-overlapping per kind: ``assign`` (a credential's
    name, a colon or equals sign and a value of 12 characters or more),
    ``access`` (AKIA keys), ``hex`` (16 or more lower-case digits). ``random``
    spans are tokens of 20 characters or more outside all of those whose mean
    log-likelihood ratio per character is above ``MIN_RATIO`` for some alphabet.

    Null and empty texts have no spans; repeated rows are scanned one by one.
    """
    spans = written(_spans(docs, id_col, text_col), "secret_matches")
    rule = F.col("kind") < 3
    ahead = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    tokens = spans.join(spans.where("kind = 3").select("row").distinct(), "row", "left_semi")
    tokens = tokens.withColumn("_end", F.max(F.when(rule, F.col("end"))).over(ahead)).withColumn("_start", F.min(F.when(rule, F.col("start"))).over(behind))
    free = tokens.where("kind = 3 and coalesce(_end <= start, true) and coalesce(_start >= end, true)").select("row", "start", "match")
    samples = spans.where(rule & ~F.col("value").rlike(LETTERS)).select(F.col("value").alias("token"), F.lit(True).alias("random")).union(
        free.where(F.col("match").rlike(LETTERS)).select("match", F.lit(False))
    )
    model = bigram_model(samples)
    scored = _bigrams(free.select(F.col("match").alias("token")).distinct(), "token").join(F.broadcast(model), "pair")
    best = F.greatest(*(F.avg(F.col("ratios")[i]) for i in range(len(ALPHABETS))))
    random = scored.groupBy("token").agg(best.alias("mean")).where(F.col("mean") > MIN_RATIO)
    added = free.join(random, free["match"] == random["token"]).select("row", "start", F.lit(True).alias("added"))

    span = F.struct("start", F.col("kind").alias("kind_no"), "end", F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1).alias("kind"))
    marked = spans.join(added.withColumn("kind", F.lit(3)), ["row", "start", "kind"], "left")
    wanted = F.when(rule | F.col("added"), span)
    return marked.groupBy("row").agg(F.first("id").alias(id_col), F.first("text_hash").alias("text_hash"), F.array_sort(F.collect_list(wanted)).alias("found")).drop("row")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret's characters replaced by ``mask``; overlapping
    spans become one mask. Texts without secrets, null ones included, stay as they are."""
    found = secret_spans(docs, id_col, text_col).where(F.size("found") > 0).dropDuplicates([id_col, "text_hash"]).select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), "found")
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_hash"]), "left")
    text = docs[text_col]
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["text"], gap, F.lit(mask))
        return F.struct(F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate(found["found"], start, step, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return joined.select(*(F.when(found["found"].isNull(), docs[c]).otherwise(masked).alias(c) if c == text_col else docs[c] for c in docs.columns))
