"""jsonflow: ingest JSON-lines feeds with Spark, separating valid records from corrupt ones.

The package is organised by role:

- ``jsonflow.sources``   readers for feed tables, JSON-lines directories and stored tables
- ``jsonflow.functions`` column-level building blocks (record splitting, permissive parsing,
  name normalisation, date checks)
- ``jsonflow.operators`` DataFrame-to-DataFrame operators (routing, dedup, profiles, linkage,
  schema inference and drift)
- ``jsonflow.sinks``     writers: quarantine, alerts, console preview, Parquet and JSON export
- ``jsonflow.streaming`` Structured Streaming jobs built from the operators
- ``jsonflow.plans``     ready-made jobs over a folder of feed tables, one function per job
"""

__version__ = "0.1.0"
