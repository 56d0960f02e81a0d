"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns packed pieces. ``run``
writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat.llm import jobs, minhash_dedup, packing, quality_classifier, secret_scan, sentence_dedup
from edgestat.llm.frames import written


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``keys(doc_id, text_hash)`` by id and text."""
    keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(text) == keys["_hash"]), how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, jobs.read(spark, sf_dir, "labels"), jobs.fit_for_training())
    scored = quality_classifier.quality(docs, model, F.col("source"), F.col("lang"))
    return _matching(docs, scored.where("not kept"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, repeated rows and rows
    without an id included. Documents without words are in no group and stay."""
    groups = minhash_dedup.near_duplicates(docs).where("n_shingles > 0")
    first = F.col("kept") & (F.col("text_hash") == F.col("component_hash"))
    dropped = groups.where(~first).select("doc_id", "text_hash")
    repeated = groups.where(first).groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    once = _matching(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _matching(docs, dropped.union(repeated), "left_anti").union(once)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages; documents with nothing left go."""
    cut = sentence_dedup.remove_repeated_passages(docs)
    kept = cut.where((F.col("removed_sentences") == 0) | (F.trim("text") != "")).drop("removed_sentences")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the ``documents`` table of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
