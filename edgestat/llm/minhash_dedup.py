"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Each text becomes its set of distinct word shingles and a signature of
   ``SYMBOLS`` MinHash values cut to 16 bits. Equal sets are one node.
2. Signatures are cut into ``CHUNKS`` chunks. Two signatures that differ in at
   most ``MAX_DISTANCE`` symbols differ in at most ``CHUNK_ERRORS`` symbols of
   some chunk (pigeonhole), so every way to leave out that many symbols of a
   chunk gives an index key, and all pairs within the distance share one.
   A pair with Jaccard similarity 0.8 is farther apart with probability 1e-4.
3. Pairs within the distance link their nodes to candidate clusters; in each
   cluster, links are confirmed on the full shingle sets.

Links only have to connect, so a group of near copies is compared with a few
leaders instead of pair by pair. A cluster too large for a task is cut into blocks,
each compared within itself and with one text that all blocks hold; only texts not
linked to that one meet the other blocks. Tasks return a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import by_tile, slices, tiled, whole_groups, written
from edgestat.llm.graph import components, connect, local_components
from edgestat.llm.wordhash import mix, shingles

SYMBOLS, CHUNKS, CHUNK_ERRORS = 20, 4, 2
MAX_DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1
# The most rows of a tile of signatures, and the most shingles of a tile of texts.
# A text counts TEXT_COST more, which bounds a tile's rows as well.
TILE_ROWS = 100_000
TILE_SHINGLES = 4_000_000
TEXT_COST = 40
SMALL_TILE = 32
_SEEDS = mix(np.arange(1, SYMBOLS + 2, dtype=np.uint64))


def _sketch(width: int):
    """Per text: shingle count, a 64-bit hash of its shingle set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, offsets = shingles(batch.column("text"), width)
            filled = np.flatnonzero(np.diff(offsets))
            starts = offsets[:-1][filled]
            signature = np.zeros((batch.num_rows, SYMBOLS), np.uint16)
            whole = np.zeros(batch.num_rows, np.uint64)
            if len(filled):
                for i in range(SYMBOLS):
                    signature[filled, i] = np.minimum.reduceat((values ^ _SEEDS[i]) * (_SEEDS[i] | np.uint64(1)), starts) >> np.uint64(5)
                whole[filled] = np.add.reduceat(mix(values ^ _SEEDS[-1]), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(np.diff(offsets)), pa.array(whole.view(np.int64)), pa.array(list(map(bytes, signature)), pa.binary())],
                ["id", "text_hash", "n_shingles", "node", "signature"],
            )

    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's keys: every chunk with every choice of symbols left out."""
    size = SYMBOLS // CHUNKS
    choices = [[c * size + i for i in kept] for c in range(CHUNKS) for kept in combinations(range(size), size - CHUNK_ERRORS)]
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
        keys = np.empty((len(signature), len(choices)), np.uint64)
        for i, kept in enumerate(choices):
            key = np.full(len(signature), i, np.uint64)
            for symbol in kept:
                key = key << np.uint64(16) | signature[:, symbol]
            keys[:, i] = mix(key)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("node").to_numpy(), len(choices)))], ["key", "node"])


def _edges(nodes: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Each position's label, a position too, as an edge of nodes."""
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["a", "b"])


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each tile, link the signatures within the distance."""
    for table, starts in whole_groups(batches, ["key", "tile_a", "tile_b"]):
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        node, size = table.column("node").to_numpy(), np.diff(starts)
        # The many small tiles are compared together, row by row with the next, the one after it and so on.
        end = np.repeat(starts[1:], size)
        at = np.flatnonzero(np.repeat(size <= SMALL_TILE, size))
        found_a, found_b = [at[:0]], [at[:0]]
        for lag in range(1, SMALL_TILE):
            at = at[at + lag < end[at]]
            near = (signature[at] != signature[at + lag]).sum(1) <= MAX_DISTANCE
            found_a.append(at[near])
            found_b.append(at[near] + lag)
        label = local_components(len(node), np.concatenate(found_a), np.concatenate(found_b))
        for i in np.flatnonzero(size > SMALL_TILE):
            own = signature[starts[i] : starts[i + 1]]
            label[starts[i] : starts[i + 1]] = starts[i] + connect(len(own), lambda k: np.flatnonzero((own != own[k]).sum(1) <= MAX_DISTANCE))
        yield _edges(node, label)


def _alike(values: np.ndarray, offsets: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """For sets of values (ascending, from offset to offset): which are similar enough to the i-th.

    Each set is held by what tells it from the usual one, the values that most sets
    have: those it has besides them and those it lacks. Two sets differ by as much as
    these do, so what near copies share costs nothing.
    """
    rows, size = len(offsets) - 1, np.diff(offsets)
    holder = np.repeat(np.arange(rows), size)
    _, term, count = np.unique(values, return_inverse=True, return_counts=True)
    usual = np.flatnonzero(2 * count > rows)
    place = np.full(len(count), -1)
    place[usual] = np.arange(len(usual))
    lacks = np.ones((rows, len(usual)), bool)
    has = place[term] >= 0
    lacks[holder[has], place[term[has]]] = False
    short, which = np.nonzero(lacks)
    holder, term = np.r_[holder[~has], short], np.r_[term[~has], usual[which]]
    by_row = term[np.argsort(holder, kind="stable")]
    extent = np.bincount(holder, minlength=rows)
    at = np.r_[0, np.cumsum(extent)]
    holder = holder[np.argsort(term, kind="stable")]
    count = np.bincount(term, minlength=len(count))
    first = np.cumsum(count) - count

    def near(i: int) -> np.ndarray:
        terms = by_row[at[i] : at[i + 1]]
        terms = terms[count[terms] > 1]
        n = count[terms]
        spots = np.repeat(first[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = (size + size[i] - extent - extent[i]) // 2 + np.bincount(holder[spots], minlength=rows)
        both[i] = size[i]
        return np.flatnonzero(100 * both >= percent * (size[i] + size - both))

    return near


def _similar_sets(width: int, percent: int):
    """Within each tile, link the texts whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["component", "tile_a", "tile_b"]):
            label = np.arange(table.num_rows)
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo > 1:
                    sets = shingles(table.column("text").slice(lo, hi - lo).combine_chunks(), width)
                    label[lo:hi] = lo + connect(hi - lo, _alike(*sets, percent))
            yield _edges(table.column("node").to_numpy(), label)

    return run


def _block(blocks: str) -> Column:
    """Which of its cluster's blocks a node is dealt to."""
    return F.pmod(F.xxhash64(F.lit("block"), "node"), F.col(blocks)).cast("int")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id``, ``kept``,
    ``text_hash`` (xxhash64 of the text, null as empty) and ``component_hash``.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``shingle_words``-word shingles (A-Z lower-cased, words split
    at ASCII white space; a shorter text is one shingle). ``component_id`` is
    the smallest id reachable over links, ``kept`` is true for that id.
    ``component_hash`` is the smallest hash of a text with that id there: with
    the id it names one text of the component, also where ids are null or shared.
    ``percent`` should be 80 or more, as the signature distance is set for it.

    Null and blank texts have no shingles and link with nothing. Repeated rows
    link like any other: each repetition of the smallest id is kept. A row
    with a null id keeps it and is kept only when no row of its component has an id.
    Other columns are ignored. An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sketches = written(texts.mapInArrow(_sketch(shingle_words), "id long, text_hash long, n_shingles long, node long, signature binary"), "sketches")
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct("id", "text_hash", "n_shingles", "signature")).alias("first"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("least"))
        .select("node", "least", "first.*")
    )
    nodes = written(nodes, "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_index_keys, "key long, node long")
    mates = tiled(keys, "key", "node", TILE_ROWS).join(nodes.select("node", "signature"), "node")
    near = by_tile(mates, "key").mapInArrow(_near_signatures, "a long, b long")
    clusters = components(near, "candidates")

    texts_of = clusters.join(nodes.drop("signature"), "node").withColumn("cost", F.col("n_shingles") + TEXT_COST)
    blocks = lambda cost: F.ceil(F.sum(cost) / TILE_SHINGLES).cast("int")
    texts_of = texts_of.join(texts_of.groupBy("component").agg(F.count("*").alias("n"), blocks("cost").alias("blocks")).where("n > 1"), "component").drop("n")
    texts_of = written(texts_of.withColumn("block", _block("blocks")), "cluster_texts")

    def confirmed(tiles: DataFrame) -> DataFrame:
        same = texts["id"].eqNullSafe(tiles["id"]) & (texts["text_hash"] == tiles["text_hash"])
        members = texts.join(tiles, same).select("node", "component", "tile_a", "tile_b", "text").dropDuplicates(["node", "tile_a", "tile_b"])
        return by_tile(members, "component").mapInArrow(_similar_sets(shingle_words, percent), "a long, b long")

    # First each block by itself and with the cluster's first text; then whatever isn't linked to that text meets the other blocks.
    leads = F.col("node") == F.col("component")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = texts_of.where(~leads).withColumn("tile_a", F.col("block")).union(texts_of.where(leads).withColumn("tile_a", every("blocks")))
    links = written(confirmed(own.withColumn("tile_b", F.lit(0))), "links")
    linked = components(links, "groups")
    split = texts_of.where("blocks > 1")
    apart = split.join(linked.select("node", F.col("component").alias("group")), "node", "left").where("not group <=> component").drop("group")
    if not apart.isEmpty():
        rest = apart.groupBy("component").agg(blocks("cost").alias("rest_blocks"))
        askers = apart.join(rest, "component").withColumn("tile_a", _block("rest_blocks")).withColumn("tile_b", every("blocks"))
        asked = split.join(rest, "component").withColumn("tile_a", every("rest_blocks")).withColumn("tile_b", F.col("block"))
        linked = components(links.union(confirmed(askers.union(asked))), "groups")

    groups = nodes.join(linked, "node", "left").select("node", "least", F.coalesce("component", "node").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("least").alias("smallest"))
    smallest = written(groups.join(smallest, "group").select("node", "smallest"), "smallest")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("id")).otherwise(F.col("smallest.id"))
    component_hash = F.when(alone, F.col("text_hash")).otherwise(F.col("smallest.text_hash"))
    return sketches.join(smallest, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"), "text_hash", component_hash.alias("component_hash")
    )
