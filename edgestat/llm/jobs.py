"""The operators applied to a folder of tables: ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestat.llm import bpe, minhash_dedup, nearest, packing, quality_classifier, quality_rules, secret_scan, sentence_dedup, sharding
from edgestat.llm import source_divergence, target_resampling, vector_dedup, warc
from edgestat.session import new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets are at least 80 % alike,
    with the document of each group to keep."""
    return minhash_dedup.near_duplicates(read(spark, root, "documents"), shingle_words=4).drop("text_hash", "component_hash")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    return packing.pack(read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by rule, a digest of the rules' spans and all
    spans as ``kind:start:end``, comma-joined."""
    found = secret_scan.secret_spans(read(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    rules = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(rules), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each repeated passage left only where it first occurs."""
    return sentence_dedup.remove_repeated_passages(read(spark, root, "documents")).select("doc_id", "text", "removed_sentences")


def fit_for_training() -> Column:
    """A labelled document is good if its quality is rated 1 and it isn't toxic."""
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being fit for training, from its text, its
    source and the language section of that source."""
    docs = read(spark, root, "documents")
    model = quality_classifier.fit(docs, read(spark, root, "labels"), fit_for_training())
    return quality_classifier.quality(docs, model, F.col("source"), F.col("lang")).drop("text_hash")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word-level BPE of every document and back: token counts, and digests of
    the ids (little-endian unsigned 32-bit) and of the decoded text."""
    decoded = bpe.decode(bpe.encode(read(spark, root, "documents")))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equally labelled vectors with cosine 0.93 or more, and how many each links to."""
    return vector_dedup.near_duplicate_vectors(read(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard; no shard holds more than 64 MiB of text."""
    return sharding.assign_shards(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives, read back and assembled into captures."""
    path = new_work_dir(spark, "warc")
    warc.write_pages(read(spark, root, "pages"), path)
    records = warc.read_records(spark, path)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    size = F.coalesce(F.octet_length("payload").cast("long"), F.col("http_length"))
    found = warc.captures(records.withColumn("payload_digest", digest).withColumn("http_length", size).drop("payload"))
    return found.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.col("response.http_length").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", "^<urn:page:([0-9-]+):", 1).try_cast("long").alias("refers_to"),
    )


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words lie from those of its language's other sources,
    and the terms that mark it."""
    return source_divergence.source_divergence(read(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, a quarter of them drawn."""
    return target_resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def repetitive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether the rules keep it."""
    return quality_rules.quality_rules(read(spark, root, "documents"))
