"""Exact quantiles of groups of any size, by repeated histograms.

A group's values are never sorted or gathered: each round counts them in
``STEPS`` steps between the smallest and the largest value that can still be the
one sought, and goes on inside the step that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestat.session import new_work_dir

STEPS = 4_096


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_quantiles(rows: DataFrame, group: str, value: str, per_mille: dict[str, int]) -> DataFrame:
    """Per ``group``: ``n``, its number of values, and for each name in ``per_mille``
    the value at position ceil(n * per_mille / 1000) in ascending order.

    Equal values each count; null values and rows without a group don't.
    """
    counts = _written(rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n")), "value_counts")
    totals = counts.groupBy("group").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    wanted = F.explode(F.create_map(*[F.lit(x) for pair in per_mille.items() for x in pair])).alias("name", "share")
    sought = _written(totals.select("group", "low", "high", "n", wanted).withColumn("rank", F.expr("(n * share + 999) div 1000")).drop("share"), "quantiles")
    while not (wide := sought.where("low < high")).isEmpty():
        near = counts.withColumnRenamed("n", "count").join(wide, "group").where("value between low and high")
        share = F.when(F.expr("high - low < double('Infinity')"), F.expr("(value - low) / (high - low)")).otherwise(F.expr("(value / 2 - low / 2) / (high / 2 - low / 2)"))
        step = F.least(F.floor(share * STEPS), F.lit(STEPS - 1))
        steps = near.groupBy("group", "name", "n", "rank", step.alias("step")).agg(F.sum("count").alias("count"), F.min("value").alias("low"), F.max("value").alias("high"))
        before = F.sum("count").over(Window.partitionBy("group", "name").orderBy("step")) - F.col("count")
        inside = steps.withColumn("rank", F.col("rank") - before).where("rank > 0 and rank <= count")
        sought = _written(sought.where("low >= high").unionByName(inside.select(*sought.columns)), "quantiles")
    picked = [F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in per_mille]
    return sought.groupBy(F.col("group").alias(group)).agg(F.max("n").alias("n"), *picked)
