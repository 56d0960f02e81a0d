"""BPE encoding with word-end symbols, by an index of pair occurrences.

All words that a batch brings anew are merged together. An index maps each
mergeable pair to its positions in these words; the active ranks are applied in
ascending order, each to all its positions at once, and the pairs that a merge
creates join the index. Decoding maps ids back to their tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import slices

WORD_END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")
KNOWN_CHUNKS = 300_000
BATCH_BYTES = 8 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is a
    visible Latin-1 character, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(free)) for b in range(256)]


class WordBPE:
    """A vocabulary in the ``tokenizers`` JSON format with the normaliser NFC,
    single spaces, lower case."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(*vocabulary.values(), *self.special.values()) + 1)
        for token, number in {**vocabulary, **self.special}.items():
            self.tokens[number] = token
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + WORD_END] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64).reshape(-1, 2)
        self.products = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        codes = self.pairs[:, 0] << 20 | self.pairs[:, 1]
        self.codes, self.ranks = np.unique(codes, return_index=True)
        # Ranks whose product can start a pair of a lower rank.
        lowest = np.full(len(self.tokens), len(merges))
        np.minimum.at(lowest, self.pairs.ravel(), np.repeat(np.arange(len(merges)), 2))
        self.early = lowest[self.products] < np.arange(len(merges))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _occurrences(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The mergeable pairs among left-right: each rank with its positions."""
        code = left << 20 | right
        spot = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        found = np.flatnonzero(self.codes[spot] == code)
        rank = self.ranks[spot[found]]
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[found[order]]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
        return zip(rank[cuts].tolist(), (at[i:j] for i, j in zip(cuts, [*cuts[1:], len(at)])))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids after all merges, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw = np.frombuffer(b"\xff" + b"\xff".join(words) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
        gap = raw == 255
        symbols = np.where(gap, -1, np.where(np.append(gap[1:], True), self.last[raw], self.inner[raw]))
        word = np.cumsum(gap)
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
            for rank, positions in self._occurrences(left, right, at):
                if rank in index:
                    index[rank].append(positions)
                else:
                    index[rank] = [positions]
                    heapq.heappush(active, rank)

        add(symbols[:-1], symbols[1:], np.arange(len(raw) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.pairs[rank]
            at = at[symbols[at] == left]
            at = at[symbols[after[at]] == right]
            if self.early[rank] or left == right:  # one place per word, then what it made possible, then the rest
                first = np.flatnonzero(np.diff(word[at], prepend=-1))
                if len(first) < len(at):
                    index[rank] = [np.delete(at, first)]
                    heapq.heappush(active, rank)
                    at = at[first]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            symbols[at], symbols[gone] = self.products[rank], -2
            after[at], before[end] = end, at
            start = before[at]
            add(np.concatenate([symbols[at], symbols[start]]), np.concatenate([symbols[end], symbols[at]]), np.concatenate([at, start]))
        kept = symbols >= 0
        ids = symbols[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept)[gap]).tolist()
        return [ids[i:j] for i, j in zip(ends, ends[1:])]

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without white space that aren't known yet."""
        words: dict[str, int] = {}
        whole, whole_word, mixed, mixed_words = [], [], [], []
        for chunk in chunks:
            if chunk in self.known:
                continue
            text = (chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")).lower()
            if text.isalpha():
                whole.append(chunk)
                whole_word.append(words.setdefault(text, len(words)))
            else:
                mixed.append(chunk)
                mixed_words.append([words.setdefault(w, len(words)) for w in WORDS.findall(text)])
        ids = self.merge([w.encode() for w in words])
        self.known.update(zip(whole, map(ids.__getitem__, whole_word)))
        self.known.update((chunk, b"".join([ids[i] for i in part])) for chunk, part in zip(mixed, mixed_words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers. Special
        tokens in a text are taken as such."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        pieces = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
            pieces.append([SPACE.split(p) if SEPARATORS.search(p) else p.split() for p in parts])
        chunks = {c for parts in pieces for part in parts[::2] for c in part}
        self._learn(chunks)
        known = self.known
        out = []
        for parts in pieces:
            if len(parts) > 1:
                for i in range(1, len(parts), 2):
                    parts[i] = [np.array([self.special[parts[i][0]]], "<u4").tobytes()]
                out.append(b"".join(x if i % 2 else known[x] for i, part in enumerate(parts) for x in part))
            else:
                out.append(b"".join(map(known.__getitem__, parts[0])))
        return out

    def decode(self, ids: bytes) -> str:
        """The ids' tokens, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def load(path: str) -> WordBPE:
    """The vocabulary of a file, read once per process."""
    return WordBPE(path)


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per input row: the id and ``ids``, its text's token ids as
    little-endian unsigned 32-bit integers in a binary value.

    Null and empty texts have no ids. Rows are encoded one by one, so repeated
    rows, null ids and an empty table need no rule. ``tokenizer_dir`` holds the
    vocabulary (default: the environment variable TOKENIZER_DIR).
    """
    path = _path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(path)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids = vocabulary.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], [id_col, "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['id']}, ids binary")


def decode(encoded: DataFrame, id_col: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """The result of :func:`encode` with ``decoded`` added: the ids' tokens,
    word-end marks included, joined by blanks. Null ids decode to an empty text."""
    path = _path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(path)
        for batch in slices(batches, "ids", BATCH_BYTES):
            text = [vocabulary.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], [*batch.schema.names, "decoded"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)[id_col]}, ids binary, decoded string")
