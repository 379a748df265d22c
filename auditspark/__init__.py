"""auditspark: control-monitoring analytics on Apache Spark.

The package turns per-company, per-fiscal-year control data into audit
reports: it stages families of review-status tables into one validated
history, reports every review action and each case's latest status,
reconciles required imports against the storage catalog, audits user
access, summarises application logs, exports tables as CSV datasets and
applies retention and compaction to logs.

Every capability is a DataFrame-to-DataFrame function built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles.

Layout:

- ``sources``: declared schemas, table readers, catalog-derived inventories.
- ``functions``: column expressions (text keys, time formats, fingerprints).
- ``operators``: reusable relational building blocks (staging, case
  windows, bounded broadcast, exact group quantiles).
- ``plans``: the reports, each a composition of operators.
- ``sinks``: CSV exports, versioned outputs and compressed bundles.
- ``upkeep``: retention, log compaction and archive expiry.
- ``streaming``: Structured Streaming versions of staging and aggregation.
- ``jobs``: ``(spark, data_dir)`` entry points that bind the plans to a
  folder of Parquet tables.
"""

__version__ = "0.1.0"
