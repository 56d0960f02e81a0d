"""Shards of bounded size by extendible hashing.

A row's address is a 64-bit hash. The directory maps address prefixes to
shards; a prefix whose rows exceed the byte limit is split on its next bit, and
only such prefixes are. Sizes are summed per prefix in the cluster, a few bits
per round, so only the last round's small sums decide a split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestat.llm.frames import written

SHARD_BYTES = 64 << 20
BITS_PER_ROUND = 12
KEY_BITS = 40


def _prefix(address: Column | str, bits: int | Column) -> Column:
    """The address' first bits as a number; 0 for none."""
    address = F.col(address) if isinstance(address, str) else address
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", address, (64 - bits).cast("int")))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (of its text in UTF-8), and its
    shard: ``shard_bits``, the length of the address prefix, ``shard_prefix``,
    its value, and ``shard``, both as one string of binary digits.

    No shard holds more than ``limit`` bytes, except one that a single larger
    text has to itself. The first ``KEY_BITS`` bits of an address come from the
    id, so a reader finds an id's shard by its hash; rows with equal ids share
    them and part on later bits, by row, only when one shard can't hold them.
    Null ids hash like any other value; null texts have 0 bytes. An empty table
    gives an empty result.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    own = F.xxhash64(F.monotonically_increasing_id())
    address = F.shiftleft(_prefix(key, KEY_BITS), 64 - KEY_BITS).bitwiseOR(_prefix(own, 64 - KEY_BITS))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"), address.alias("address"))
    left = rows = written(rows, "addresses")
    parts, depth = [], 0
    while depth < 64 and not left.isEmpty():
        reach = min(depth + BITS_PER_ROUND, 64)
        cells = written(left.groupBy(_prefix("address", reach).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")), "shard_cells")
        bits = F.explode(F.sequence(F.lit(depth), F.lit(reach)))
        levels = cells.withColumn("bits", bits).withColumn("prefix", F.call_function("shiftrightunsigned", F.col("cell"), F.lit(reach) - F.col("bits")))
        sizes = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fits = sizes.where((F.col("bytes") <= limit) | (F.col("n") == 1) | (F.col("bits") == 64)).select("bits", "prefix")
        found = levels.select("cell", "bits", "prefix").join(fits, ["bits", "prefix"]).groupBy("cell").agg(F.min(F.struct("bits", "prefix")).alias("shard"))
        placed = written(left.withColumn("cell", _prefix("address", reach)).join(found, "cell", "left").drop("cell"), "shards")
        parts.append(placed.where("shard is not null"))
        left = placed.where("shard is null").drop("shard")
        depth = reach
    done = rows.withColumn("shard", F.lit(None).cast("struct<bits:int,prefix:bigint>")).where("false")
    for part in parts:
        done = done.union(part)
    name = F.when(F.col("shard.bits") == 0, "").otherwise(F.expr("lpad(bin(shard.prefix), shard.bits, '0')"))
    return done.select(F.col("id").alias(id_col), "n_bytes", F.col("shard.bits").alias("shard_bits"), F.col("shard.prefix").alias("shard_prefix"), name.alias("shard"))
