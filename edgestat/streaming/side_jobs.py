"""Side streams: quarantine capture and CPU-metric indexing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.operators import normalize
from edgestat.plans.metrics import cpu_samples
from edgestat.sinks.files import read_parts
from edgestat.streaming.kpi_stream import write_batch_quarantine

INDEX_NAME = "cpu_metrics"


def quarantine_writer(layouts: Callable[[], list[normalize.Layout]], topics, path: str):
    """Append each batch's rejected lines, verbatim, partitioned by reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = normalize.parse(batch.where(F.col("topic").isin(*topics)), layouts(), with_columns=False)
        rejects = normalize.rejected(parsed).persist()
        try:
            if not rejects.isEmpty():
                write_batch_quarantine(rejects, path, batch_id)
        finally:
            rejects.unpersist()

    return write


def bulk_lines(samples: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Search-index bulk NDJSON: an ``index`` action naming the document id
    (topic/partition/offset, so re-indexing replaces) and, on the next line of
    the same value, the document."""
    doc_id = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), doc_id.alias("_id")).alias("index")))
    doc = F.to_json(F.struct(*samples.columns), {"ignoreNullFields": "false"})
    return samples.select(F.concat_ws("\n", action, doc).alias("value"))


def index_writer(path: str, index: str = INDEX_NAME):
    """Write each non-empty batch of CPU samples as bulk files under its batch
    id (a replayed batch replaces its own files)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        samples = cpu_samples(batch).persist()
        try:
            if samples.isEmpty():
                return
            lines = bulk_lines(samples, index).withColumn("batch", F.lit(int(batch_id)).cast("long"))
            lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").text(path)
        finally:
            samples.unpersist()

    return write


SAMPLE_DOC = "topic STRING, partition INT, offset BIGINT, " + ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.CPU_SAMPLE
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The indexed documents, one per id, as an index built from the bulk
    files holds them."""
    raw = read_parts(spark, path, "value STRING, batch BIGINT", "text")
    docs = raw.where(~F.col("value").startswith('{"index"')).select(F.from_json("value", SAMPLE_DOC).alias("d"), "batch")
    cols = [c.split(" ")[0] for c in SAMPLE_DOC.split(", ")]
    return docs.select("d.*").dropDuplicates(["topic", "partition", "offset"]).select(*cols)


def run_side_stream(source: DataFrame, writer, checkpoint: str) -> None:
    query = source.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
