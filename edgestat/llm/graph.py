"""Connected components, within a task with numpy and across the cluster."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import written


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for edges a-b over 0..size-1."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def connect(size: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """The smallest node of each node's component, where ``near(i)`` gives the
    nodes linked to node i, i itself included or not.

    Only nodes whose links can still tell something are asked for: first one
    leader after the other, from the nodes that no leader before reached; then the
    nodes outside the largest component, as a link between two components has an end
    there. In a group of near copies a few leaders reach all.
    """
    label, asked, reached = np.arange(size), np.zeros(size, bool), np.zeros(size, bool)

    def ask(i: int) -> None:
        found = np.append(near(i), i)
        asked[i] = reached[found] = True
        met = np.unique(label[found])
        if len(met) > 1:
            merged = np.zeros(size, bool)
            merged[met] = True
            label[merged[label]] = met[0]

    for i in range(size):
        if not reached[i]:
            ask(i)
    while True:
        outside = np.flatnonzero((label != np.bincount(label).argmax()) & ~asked)
        if not len(outside):
            return label
        ask(outside[0])


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``edges(a, b)`` of longs to ``(node, component)``; component is the
    component's smallest node. Nodes without an edge don't appear.

    Each round every node merges into its smallest neighbour in a hashed
    order, which at least halves the unfinished nodes on average, so chains
    take a logarithmic number of rounds too. Aggregations combine before
    they shuffle, and a node with very many edges is never gathered.
    """
    hashed = written(edges.where("a != b").select("a", "b", F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).distinct(), name)
    labels = hashed.select(F.col("a").alias("node"), F.col("u").alias("at")).union(hashed.select("b", "v")).distinct()
    left = hashed.select("u", "v")
    while True:
        both = left.union(left.select("v", "u"))
        into = written(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to")), name)
        if into.isEmpty():
            break
        labels = written(labels.join(into, labels["at"] == into["u"], "left").select("node", F.coalesce("to", "at").alias("at")), name)
        ends = into.select(F.col("u").alias("v"), F.col("to").alias("to_v"))
        left = left.join(into, "u").join(ends, "v").select(F.col("to").alias("u"), F.col("to_v").alias("v")).where("u != v").distinct()
        left = written(left, name)
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
