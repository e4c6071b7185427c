"""stockweave: retail operations analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators and Structured
Streaming jobs for store inventory reconciliation, checkout analytics,
cashier-risk features and alerts, serving-table keys, supply-chain recall
tracing, document retrieval, data quality, governance and assistant
telemetry.

Layout:

* ``sources``   - reading tables in place, bounded scans, file listings, sinks.
* ``functions`` - reusable ``Column`` expressions (metrics, masks, parsers).
* ``operators`` - the operators of each domain, pure DataFrame functions.
* ``plans``     - named jobs that read tables from a folder and compose
  operators; each has the signature ``(spark, data_dir, **params)``.
* ``streaming`` - continuous forms of the jobs over file or bus sources.
"""

__version__ = "0.1.0"
