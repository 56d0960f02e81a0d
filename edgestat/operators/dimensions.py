"""Dimension joins: customer domains and the server inventory.

Spark broadcasts a dimension or shuffles it, by its size in bytes. Joins are
left joins with plain SQL semantics: unknown keys give nulls and a key listed
twice repeats the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_business(df: DataFrame, domains: DataFrame, key: str = "reqdomain") -> DataFrame:
    """Add ``busi_name`` by ``key = domain`` (exact, case-sensitive)."""
    dim = domains.select(F.col("domain").alias("__domain"), "busi_name")
    return df.join(dim, F.col(key) == F.col("__domain"), "left").drop("__domain")


def join_region(df: DataFrame, servers: DataFrame, key: str = "server_ip", region_as: str = "city", with_group: bool = False) -> DataFrame:
    """Add the server's region (as ``region_as``) and, optionally, its group
    by ``key = busi_ipv4``."""
    cols = [F.col("busi_ipv4").alias("__ipv4"), F.col("region").alias(region_as)]
    if with_group:
        cols.append("busi_grpname")
    dim = servers.select(*cols)
    return df.join(dim, F.col(key) == F.col("__ipv4"), "left").drop("__ipv4")
