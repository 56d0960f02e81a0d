"""Document operators against brute force on small made-up tables."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgestat.llm import bpe, minhash_dedup, packing, quality_classifier, secret_scan, sentence_dedup, sharding
from edgestat.llm.graph import connect
from tests.llm.helpers import CLASHING, DOCS, odd_rows, prose, table


def edited(text: str, every: int, offset: int) -> str:
    """``text`` with one word in ``every`` replaced."""
    return " ".join("zz" if i % every == offset else w for i, w in enumerate(text.split(" ")))


def brute_groups(rows, width, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = defaultdict(lambda: None)
    for g, (number, _) in zip(group, rows):
        smallest[g] = min((x for x in (smallest[g], number) if x is not None), default=None)
    return Counter((number, len(s), smallest[g]) for g, s, (number, _) in zip(group, sets, rows))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", 5)
    monkeypatch.setattr(minhash_dedup, "TILE_SHINGLES", 700)
    base = [prose(i, 120) for i in range(4)]
    rows = [(100 - i, edited(base[i % 4], every, i % every)) for i, every in enumerate([35, 60, 120] * 13)] + odd_rows()
    out = minhash_dedup.near_duplicates(table(spark, rows, CLASHING), shingle_words=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out) == brute_groups(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)
    assert len({r.component_id for r in out}) < len(rows) - 10


def test_bpe_matches_the_tokenizers_library(spark):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [prose(i, 50) for i in range(20)] + [
        "don't WE'LL they've 12345 a_b--c!!! aaaaaaaaaaaaaaaaaaaaa", "x<|endoftext|>y <|startoftext|> <|endoftext", "ΑΣ Σ ΣΑΣ İstanbul ŉ ǅ", "a\x1cb\x85c d　e\x00f",
        "é ̈x नमस्ते 漢字かな 🙂👍🏽 ﬁ ½ ²", "ababababab abcabcabc mississippi" * 50,
    ]
    rows = [*enumerate(texts, 100), *odd_rows()]
    out = bpe.decode(bpe.encode(table(spark, rows, CLASHING))).collect()
    wanted = Counter()
    for number, text in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        wanted[number, np.array(ids, "<u4").tobytes(), own.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in out) == wanted


def test_packing_is_exact_and_tight(spark):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i + 100, prose(i, 20 + 37 * i % 900)) for i in range(60)] + [(900, "a <|endoftext|> b")] + odd_rows()
    out = packing.pack(table(spark, rows, CLASHING), capacity=512).collect()
    wanted = Counter()
    for number, text in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range(len(ids) % 512 or 512, len(ids) + 1, 512)]
        wanted.update((number, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in out) == wanted
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= -(-sum(r.length for r in out) // 512) + 1


SECRETS = [  # made up; none of these was ever in use
    'API_KEY: "abcdEFGH1234=="', "password=short", "token: secret:abcdefghijklmnop", "apikey='0123456789abcdef0123'", "AKIAABCDEFGHIJKLMN AKIASHORT",
    "é🙂 passwd = Zz.9_-/+=aaaaaa, sha deadbeefdeadbeef1", "0123456789abcde", "deadbeefdeadbeefdeadbeef",
]


def test_secrets_match_the_rules(spark):
    rows = [*enumerate(SECRETS, 100), (200, " ".join(SECRETS * 40)), *odd_rows()]
    patterns = {
        "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)",
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    wanted = Counter()
    for number, text in rows:
        spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if len(m[1]) >= least[kind]]
        wanted[number, tuple(sorted(spans))] += 1
    out = secret_scan.secret_spans(table(spark, rows, CLASHING)).collect()
    assert Counter((r.doc_id, tuple((s.start, s.kind_no, s.end) for s in r.found if s.kind != "random")) for r in out) == wanted


def test_models_add_random_strings_and_leave_identifiers(spark):
    rng = np.random.default_rng(1)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    names = ["".join(prose(i, 12).replace(".", "").split())[:30] for i in range(60)]
    strings = ["".join(rng.choice(letters, 32)) for _ in range(20)]
    rows = [(i, f"{name} and token={''.join(rng.choice(letters, 24))}") for i, name in enumerate(names)] + [(100 + i, f"see {s} there") for i, s in enumerate(strings)]
    docs = table(spark, rows, CLASHING)
    added = {r.doc_id for r in secret_scan.secret_spans(docs).collect() if any(s.kind == "random" for s in r.found)}
    assert added == set(range(100, 120))
    masked = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert masked[100] == "see [SECRET] there" and masked[3] == f"{names[3]} and [SECRET]"


def test_keys_unlike_the_rules_matches_are_found(spark):
    # All keys are made up. The rules match hexadecimal strings only; the other keys have no keyword.
    rng = np.random.default_rng(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    draw = lambda alphabet, n: "".join(rng.choice(list(alphabet), n))
    keys = [make() for make in (lambda: draw(letters + "+/", 40), lambda: "ghp_" + draw(letters, 36), lambda: draw(letters, 24), lambda: draw(letters, 42) + "==") for _ in range(25)]
    ordinary = ["usr/local/share/documents/readme", "SOME_LONG_CONSTANT_NAME", "getElementByIdentifierName", "/2021/03/14/what-we-learned-this-year", "=" * 30, "-" * 30, "+---------+---------+", "2021-03-14-12-33-55-001"]
    hexadecimal = [(1000 + i, f"commit {draw('0123456789abcdef', 40)}") for i in range(200)]
    for samples in ([], hexadecimal):
        rows = [*((i, f"see {key} there") for i, key in enumerate(keys)), *((500 + i, f"see {word} there") for i, word in enumerate(ordinary)), *samples]
        found = {r.doc_id for r in secret_scan.secret_spans(table(spark, rows)).collect() if any(s.kind == "random" for s in r.found)}
        assert len(found & set(range(100))) >= 95 and found <= set(range(100))


def test_repeated_passages_stay_once(spark):
    passage = prose(77, 54)
    rows = [(1, f"{prose(1, 40)}. {passage} {prose(2, 40)}"), (2, f"{prose(3, 35)} {passage}\n{prose(4, 30)}"), (3, prose(6, 90)), *((i, f"Start {i}. {passage}") for i in range(10, 40)), *[(n and n + 100, t) for n, t in odd_rows()]]
    out = {r.doc_id: r for r in sentence_dedup.remove_repeated_passages(table(spark, rows, CLASHING)).collect()}
    texts = dict(rows)
    middle = " ".join(passage.split()[9:])
    assert out[1].text == texts[1] and out[3].text == texts[3] and out[3].removed_sentences == 0
    assert middle not in out[2].text and prose(3, 27) in out[2].text and out[2].text.endswith(prose(4, 30))
    assert all(middle not in out[i].text and out[i].text.startswith(f"Start {i}.") for i in range(10, 40))
    assert out[101].text is None and out[104].text == " \t\n " and len(out[105].text) == len(texts[105]) and len(out[106].text) < 100


def test_short_passages_without_punctuation_are_found_at_any_offset(spark):
    plain = lambda seed, words: prose(seed, words, words + 1)
    rows = [(1000 * copy + i, f"{plain(5000 * copy + i, 30 + i % 17)} {plain(i, 51)} {plain(9000 * copy + i, 30)}") for i in range(1, 301) for copy in (1, 2)]
    out = {r.doc_id: r for r in sentence_dedup.remove_repeated_passages(table(spark, [*rows, (1, "again " * 100)])).collect()}
    assert all(out[1000 + i].removed_sentences == 0 and len(out[2000 + i].text.split()) <= len(dict(rows)[2000 + i].split()) - 20 for i in range(1, 301))
    assert 20 <= len(out[1].text.split()) < 45


def test_shards_split_only_where_needed(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(5000, "y" * 30)] * 300 + [(5001, "z" * 9000)] + odd_rows()[:5]
    out = sharding.assign_shards(table(spark, rows, CLASHING), limit=2000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in out) == Counter((n, len((t or "").encode())) for n, t in rows)
    sizes, counts = Counter(), Counter()
    for r in out:
        for bits in range(r.shard_bits + 1):
            sizes[r.shard[:bits]] += r.n_bytes
            counts[r.shard[:bits]] += 1
    for shard in {r.shard for r in out}:
        assert sizes[shard] <= 2000 or counts[shard] == 1
        assert not shard or sizes[shard[:-1]] > 2000


def test_quality_on_held_out_documents(spark):
    def text(i):
        return prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()) if i % 2 else "spam spam " * (20 + i % 9)

    rows = [(i, text(i), f"host{i % 5}", "en") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (1, None)], "doc_id long, quality int")
    docs = table(spark, rows + [(1000 + (n or 0), t, None, None) for n, t in odd_rows()])
    model = quality_classifier.fit(docs, labels, F.col("quality") == 1)
    out = {r.doc_id: r for r in quality_classifier.quality(docs, model, F.col("source"), F.col("lang")).collect()}
    held_out = range(300, 600)
    assert sum(out[i].kept == (i % 3 > 0) for i in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.quality <= 1 for r in out.values())


def test_quality_knows_marked_words_by_their_stem(spark):
    # "Kruzzak" is a made-up insult whose ending is new each time; good texts hold it once in 400 words.
    def text(i):
        words = prose(i, 400).split()
        for at in range(7, 400, 50 if i % 4 == 0 else 400):
            words[at] = "kruzzak" + prose(1000 * i + at, 1).rstrip(".")
        return " ".join(words)

    docs = table(spark, [(i, text(i), "one", "en") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels, F.col("quality") == 1)
    out = {r.doc_id: r.kept for r in quality_classifier.quality(docs, model, F.col("source"), F.col("lang")).collect()}
    assert sum(out[i] == (i % 4 > 0) for i in range(200, 400)) >= 195


def test_sites_move_undecided_documents(spark):
    model = quality_classifier.QualityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(12), np.ones(12), np.r_[np.zeros(5), 4.0, np.zeros(6), -12.0])
    rows = [(i, "w " * (60 if i % 2 else 7), "good" if i % 2 else "bad") for i in range(400)] + [(900, "w " * 20, "good"), (901, "w " * 20, "bad"), (902, "w " * 20, "new")]
    out = {r.doc_id: r for r in quality_classifier.quality(table(spark, rows), model, F.col("source"), F.lit("")).collect()}
    assert out[900].evidence == out[901].evidence and out[900].quality > out[902].quality > out[901].quality


@pytest.mark.parametrize(
    "operator",
    [
        minhash_dedup.near_duplicates, packing.pack, secret_scan.secret_spans, secret_scan.redact, sentence_dedup.remove_repeated_passages, sharding.assign_shards,
        lambda d: bpe.decode(bpe.encode(d)),
        lambda d: quality_classifier.quality(d, quality_classifier.fit(d, d, F.col("n_chars") == 1), F.col("source"), F.col("lang")),
    ],
)
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []




def test_near_copies_are_compared_with_few_leaders():
    sets = [sorted({*range(1, 60)} - {i % 59 + 1} | {1000 + i}) for i in range(3000)] + [[5000, 5001], [5000, 5001]]
    near = minhash_dedup._alike(np.concatenate(sets).astype(np.uint64), np.r_[0, np.cumsum([len(s) for s in sets])], 80)
    asked = []
    label = connect(len(sets), lambda i: asked.append(i) or near(i))
    assert label.tolist() == [0] * 3000 + [3000, 3000] and len(asked) < 5
