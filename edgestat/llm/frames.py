"""Helpers shared by the operators: written intermediate tables, splitting of
large groups into tiles, and Arrow batches cut into slices or whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestat.session import new_work_dir

SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back, so
    that later steps neither repeat its work nor depend on executors' disks."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tiled(rows: DataFrame, key: str, member: str, limit: int, weight: str | None = None) -> DataFrame:
    """Rows that share ``key`` with another row, dealt out for pairwise comparison.

    A key with up to ``limit`` rows (or summed ``weight``) is one tile. A larger
    one is dealt into blocks by ``member``, and each pair of blocks is a tile,
    so that a task holds two blocks at most while every pair still meets.
    Adds ``block``, ``tile_a`` and ``tile_b``: pairs count in the tile
    (a, a) when both rows are in block a, in (a, b) when their blocks differ.
    Join further columns to the result, then call :func:`by_tile`.
    """
    size = F.sum(F.col(weight).cast("double")) if weight else F.count("*").cast("double")
    groups = rows.groupBy(key).agg(F.count("*").alias("_n"), F.ceil(size / limit).cast("int").alias("_blocks")).where("_n > 1")
    block = F.pmod(F.xxhash64(F.lit("block"), F.col(member)), F.col("_blocks")).cast("int")
    return (
        rows.join(groups, key)
        .withColumn("block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile_a", F.least("block", "_other"))
        .withColumn("tile_b", F.greatest("block", "_other"))
        .drop("_n", "_blocks", "_other")
    )


def by_tile(rows: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`tiled` with each tile whole in one partition, and in order."""
    return rows.repartition(key, "tile_a", "tile_b").sortWithinPartitions(key, "tile_a", "tile_b")


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes in each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - 1) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(int(lo), int(hi - lo))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by integer ``keys``, joined so that no group is cut:
    (rows, offsets of the groups in them)."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[:1] = True
        for key in keys:
            value = table.column(key).to_numpy()
            change[1:] |= value[1:] != value[:-1]
        return np.flatnonzero(change)

    for batch in batches:
        if not batch.num_rows:
            continue
        last = held and all(held[-1].column(k)[-1].as_py() == batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        held.append(batch)
        if last:
            continue
        table = pa.Table.from_batches(held)
        starts = bounds(table)
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1])), starts
            held = table.slice(int(starts[-1])).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.r_[bounds(table), table.num_rows]
