"""Source divergence, target resampling and quality rules against brute force on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

from edgestat.llm import jobs, quality_rules, source_divergence, target_resampling
from tests.llm.helpers import CLASHING, odd_rows, prose, table

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
GROUPED = "doc_id long, text string, lang string, source string, count long, term string, docs long, rank int, value string, total int"


def divergence(rows, min_docs):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {source: share(c) for (at, source), c in counts.items() if at == lang}
        every = share(sum((c for (at, _), c in counts.items() if at == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], every[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > every[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(listed, 1)}
    return out


def grouped_rows():
    rng = random.Random(3)
    vocabulary = prose(1, 60).replace(".", "").split() + ["Été", "naïve漢字", "sevenfold" * 3, "sevenfold" * 3 + "x", "eightlet", "eightletter"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=30)) + "-3x" * (i % 3), rng.choice(["en", "de", None]), f"s{min(i % 7, 3)}") for i in range(60)]
    return rows + [(90, None, "en", "s9"), (91, "", "fr", "s1"), (92, "one two", "fr", None), (93, "9 - 9", None, None), (94, "a" * 90_000, "en", "s1"), (94, "a" * 90_000, "en", "s1"), (None, prose(1, 20), "en", "s2")]


def test_source_divergence_matches_brute_force(spark):
    rows = grouped_rows()
    out = source_divergence.source_divergence(table(spark, rows, GROUPED), min_docs=3).collect()
    assert len(out) == len({tuple(r) for r in out})
    assert {tuple(r) for r in out} == divergence(rows, 3)


def test_pointers_sort_words_by_their_bytes():
    words = [w.encode() for w in ("b", "a", "abcdefgh", "abcdefghi", "abcdefgh", "a", "ab", "abcdefghabcdefghz", "abcdefghabcdefghy", "é")]
    data, offsets = np.frombuffer(b" ".join(words), np.uint8), np.array([0, len(b" ".join(words))])
    starts, ends = source_divergence.word_pointers(data, offsets)
    order, new = source_divergence.sorted_pointers(data, starts, ends)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: words[i])
    assert new.sum() == len(set(words))


def resampled(rows, target):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(number, *features(text)) for number, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for number, words, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if number is None else number}".encode()).hexdigest()[:8], 16)
        scored.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), number, len(f), weight))
    scored.sort(key=lambda x: (-x[0], -x[1], x[2] is None, x[2] or 0))
    drawn = 25 * sum(x[0] for x in scored) // 100
    return Counter((number, n, weight, score, i if i <= drawn else None) for i, (_, score, number, n, weight) in enumerate(scored, 1))


def test_resampling_matches_brute_force(spark):
    rows = [(i, prose(i % 9, 5 + i)) for i in range(50)] + [(70, prose(2, 400) * 5), (71, "ÀB c_d 12-34 " * 10)] + odd_rows()
    target = [prose(3, 80), None, "", prose(4, 200)]
    out = target_resampling.resample(table(spark, rows, CLASHING), table(spark, list(enumerate(target)), "item_id long, text string, score long"))
    assert Counter(map(tuple, out.collect())) == resampled(rows, target)


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(1)
    counts, gain = rng.integers(0, 3_000, (3, target_resampling.BUCKETS)), rng.integers(-20_000, 20_000, target_resampling.BUCKETS)
    row, bucket = np.nonzero(counts)
    planes = target_resampling.bit_planes(row, bucket, counts[row, bucket], 3)
    signs = target_resampling.bit_planes((gain < 0).astype(int), np.arange(len(gain)), np.abs(gain), 2)
    assert target_resampling.gain_sums(planes, signs).tolist() == (counts @ gain).tolist()


def measured(text):
    words = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
    tokens = [w.group() for w in words]
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def inside(width, later):
        windows = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        count = Counter(windows)
        starts = [i for i, w in enumerate(windows) if count[w] > 1 and (not later or windows.index(w) < i)]
        return {i + j for i in starts for j in range(width)}

    chars = sum(map(len, tokens))
    line_chars = sum(len(re.sub(r"[\x20\x09-\x0D]", "", line)) for i, line in enumerate(lines) if line in lines[:i])
    repeated = len(inside(8, False))
    failed = len(tokens) < 20 or 100 * repeated > 30 * len(tokens)
    shares = [100 * sum(len(tokens[i]) for i in inside(n, True)) <= percent * chars for n, percent in quality_rules.NGRAM_PERCENT.items()]
    kept = not failed and all(shares) and 100 * line_chars <= quality_rules.LINE_PERCENT * chars
    return len(tokens), chars, len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed, kept


def test_quality_rules_match_brute_force(spark):
    line, other = prose(1, 9), prose(2, 12)
    texts = [prose(i, 15 + 10 * i) for i in range(8)] + [
        f"{line}\n{other}\n{line}\n{prose(3, 40)}", f"{line}\n" * 6, f"{line}\n{line.upper()}\n" + prose(4, 60), f"\n\n \n{line}\n\n{line} \n" + prose(5, 90), "Buy now! " * 40,
        " ".join(w for w in prose(6, 12).split() for _ in range(7)), "é漢 <b> | # $5 & x*y % \x1cq\x85r　s " * 2 + prose(7, 30), prose(8, 60) + " " + " ".join(prose(8, 60).split()[10:22]), "\n".join([other, line] * 2 + [prose(9, 200)]),
    ]
    rows = [*enumerate(texts, 10), *(r for r in odd_rows() if r[0] not in (5, 6))]
    out = quality_rules.quality_rules(table(spark, rows, CLASHING)).collect()
    assert Counter(tuple(r)[:8] for r in out) == Counter((number, *measured(text)) for number, text in rows)
    assert {(r.base_failed, r.kept) for r in out} == {(True, False), (False, False), (False, True)}


def test_very_long_texts_and_empty_tables(spark):
    long = table(spark, [(1, prose(5, 300_000)), (2, "x" * 3_000_000)], CLASHING)
    assert {(r.n_words, r.kept) for r in quality_rules.quality_rules(long).collect()} == {(300_000, True), (1, False)}
    empty = table(spark, [(1, "a")], GROUPED).where("doc_id = 0")
    assert source_divergence.source_divergence(empty).count() == target_resampling.resample(empty, empty).count() == quality_rules.quality_rules(empty).count() == 0


def test_jobs_return_every_document(spark, sf01):
    n = spark.read.parquet(f"{sf01}/documents.parquet").count()
    drawn = jobs.resampled_documents(spark, sf01)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == n
    assert jobs.repetitive_documents(spark, sf01).count() == n
    assert jobs.divergent_sources(spark, sf01).columns == ["lang", "source", "part", "item", "value", "rank"]
