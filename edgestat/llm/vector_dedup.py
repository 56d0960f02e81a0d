"""Near-duplicate vectors by Euclidean p-stable hashing.

Equal vectors are one node and linked by arithmetic. Nodes are scaled to length 1.
Each of several tables projects them on Gaussian directions, shifts and cuts the
results into steps of ``STEP``; vectors in one cell of a table are compared exactly.
The more vectors, the more directions, so that a cell holds about ``CELL_ROWS``
unrelated ones at any size; and the more tables, so that two vectors with cosine
0.93 share a cell with probability 0.9995, closer ones more surely. A pair counts in
the first table whose cell it shares, so link counts add up without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import by_tile, tiled, whole_groups, written
from edgestat.llm.graph import components, local_components
from edgestat.llm.vectors import matrix, usable
from edgestat.llm.wordhash import mix

STEP = 2.0
CELL_ROWS = 8
MISSED = 0.0005
TILE_ROWS = 2_000


def _same_step(distance: float) -> float:
    """How likely two vectors so far apart fall into one step along a Gaussian direction."""
    t = STEP / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_sizes(rows: int) -> tuple[int, int]:
    """Tables and directions for each when so many vectors have one label."""
    near, far = _same_step(math.sqrt(2 * (1 - 0.93))), _same_step(math.sqrt(2))
    directions = max(4, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log(1 - near**directions)), directions


@lru_cache(maxsize=64)
def _projections(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The directions for vectors of a length, and the shifts along them."""
    rng = np.random.default_rng(7)
    return rng.standard_normal((size, count)), rng.uniform(0, STEP, count)


def _cells(tables: int, directions: int):
    """Each vector's cell in every table, as 64-bit keys that hold label, length and table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            yield from _cells_of(whole, tables, directions)

    return run


def _cells_of(whole: pa.RecordBatch, tables: int, projections: int) -> Iterator[pa.RecordBatch]:
    if whole.num_rows:
        length = pc.list_value_length(whole.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(length).tolist():
            batch = whole.filter(pa.array(length == size))
            directions, shifts = _projections(size, tables * projections)
            x = matrix(batch.column("vector"), size)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            steps = np.floor((x @ directions + shifts) / STEP).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
            key = mix(batch.column("label_hash").to_numpy().view(np.uint64))[:, None] + np.arange(tables, dtype=np.uint64)
            for i in range(projections):
                key = mix(key * np.uint64(3) + steps[:, :, i])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(key.view(np.int64)))], ["node", "cells"])


def _links(threshold: float, tables: int):
    """Per tile: a spanning forest (node, root) and each node's links to other vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cell", "tile_a", "tile_b", "size"]):
            values = matrix(table.column("vector"), 1).ravel()
            at = np.r_[0, np.cumsum(table.column("size").to_numpy(), dtype=np.int64)]
            cells = table.column("cells").combine_chunks().flatten().to_numpy().reshape(-1, tables)
            number = table.column("table").to_numpy()
            cross = table.column("tile_a").to_numpy() != table.column("tile_b").to_numpy()
            block, node, copies = (table.column(c).to_numpy() for c in ("block", "node", "copies"))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo < 2:
                    continue
                x = values[at[lo] : at[hi]].reshape(hi - lo, -1)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                near = np.triu(x @ x.T >= threshold, 1)
                if cross[lo]:
                    near &= block[lo:hi, None] != block[lo:hi]
                i, j = np.nonzero(near)
                if len(i) and number[lo]:
                    new = np.ones(len(i), bool)
                    for t in range(number[lo]):
                        new &= cells[lo + i, t] != cells[lo + j, t]
                    i, j = i[new], j[new]
                a.append(i + lo)
                b.append(j + lo)
            a, b = np.concatenate(a), np.concatenate(b)
            links = np.zeros(len(node), np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = local_components(len(node), a, b)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[root[found]]), pa.array(links[found])], ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per input row: id, ``n_links`` (other vectors of the same label and length
    with cosine >= ``threshold``), ``component_id`` (the smallest id reachable
    over links) and ``kept`` (the id is that one).

    Rows with a null label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing. Repeated rows are vectors of their own. Null ids order last.
    Other columns are ignored, an empty table gives an empty result. ``threshold`` below 0.93 would lose links.
    """
    if threshold < 0.93:
        raise ValueError("threshold must be at least 0.93")
    vector, label = F.col(vector_col), F.col(label_col)
    node = F.when(label.isNotNull() & usable(vector), F.xxhash64(label, F.size(vector), vector))
    rows = written(vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), label.alias("label"), node.alias("node")), "vectors")
    size = F.size("vector")
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    nodes = written(nodes.select("node", "copies", "vector", size.alias("size"), F.xxhash64("label", size).alias("label_hash")), "nodes")
    most = nodes.groupBy("label_hash").count().agg(F.max("count")).first()[0] or 0
    tables, directions = table_sizes(most)
    cells = written(nodes.mapInArrow(_cells(tables, directions), "node long, cells array<long>"), "cells")
    placed = cells.select("node", F.posexplode("cells").alias("table", "cell"))
    pairs = tiled(placed, "cell", "node", TILE_ROWS).join(cells, "node").join(nodes.drop("label_hash"), "node")
    pairs = by_tile(pairs, "cell").sortWithinPartitions("cell", "tile_a", "tile_b", "size")
    found = written(pairs.mapInArrow(_links(threshold, tables), "a long, b long, links long"), "vector_links")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"), "vector_groups")
    ids = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("least"))
    members = nodes.select("node", "copies").join(ids, "node").join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("least").alias("smallest"))
    members = members.join(smallest, "component").select("node", "smallest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = rows.select("id", "node").join(members, "node", "left")
    component = F.coalesce("smallest", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
