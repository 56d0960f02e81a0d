"""A record table delivered to a stream part by part, as a broker would.

The records are split into folders once; releasing a folder moves it to where
the stream reads, so the stream's next run finds just those records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from edgestat import schemas
from edgestat.sinks.files import names_in

# A row group is read by one task. Small ones let all cores share the few files of a part.
ROW_GROUP_BYTES = 2 << 20


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of all record files at any depth of ``folder``."""
    return spark.readStream.schema(schemas.RECORDS).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


class Feed:
    def __init__(self, records: DataFrame, part: Column, work: str):
        """Split ``records`` by the text of ``part`` under ``work``; records for
        which it is null stay out."""
        self.spark = records.sparkSession
        self.held, self.released = f"{work}/held", f"{work}/released"
        parts = records.withColumn("part", part).where("part is not null").hint("rebalance", "part")
        parts.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("part").parquet(self.held)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path(self.released).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path(self.released))

    def parts(self) -> list[str]:
        """The parts not released yet, in text order."""
        return [name.removeprefix("part=") for name in names_in(self.spark, self.held) if name.startswith("part=")]

    def release(self, part: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        source = path(f"{self.held}/part={part}")
        source.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).rename(source, path(f"{self.released}/part={part}"))

    def stream(self) -> DataFrame:
        return record_files(self.spark, self.released)
