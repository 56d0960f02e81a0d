"""edgestat: CDN log analytics on Spark.

Normalises web (B2B) and video (OTT) access logs from several vendors,
shares each request's bytes across the five-minute buckets it spans, and
reports traffic, bandwidth, concurrency, cache hits, errors and latency per
server, domain and view type, in batch and in Structured Streaming.

Subpackages:

- ``functions``: column expressions (field access, time dialects, flags,
  buckets, labels) that every job composes.
- ``operators``: DataFrame -> DataFrame steps (log layouts, proration,
  interval filters, KPI aggregations, dimension joins).
- ``sources`` / ``sinks``: readers for record tables, landed facts and
  dimensions; writers for hourly facts, quarantine, reports, the additive
  KPI store and the search-index bulk files.
- ``plans``: whole reports and analyses built from the operators.
- ``streaming``: the micro-batch jobs (KPI streams, landing streams,
  quarantine and CPU-metric indexing) and the replay check.
- ``queries``: one function per named job, taking ``(spark, root)`` where
  ``root`` is a folder holding the input tables as ``<name>.parquet``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
