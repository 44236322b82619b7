"""Football match-result analytics on Spark DataFrames, SQL and Structured Streaming.

The package ingests match records from arriving CSV files or a message topic,
validates them, computes goal leaderboards, tournament popularity and host-venue
counts per arriving batch or over the whole history, stores replay-safe result
tables and exports them as text lines, wide-column cells or topic messages.

Layout:

- ``functions``  column expressions (trimming, line cleaning, CSV validation)
- ``sources``    readers for the stored tables, watched folders and topics
- ``operators``  DataFrame -> DataFrame transformations
- ``sinks``      writers for result tables, text exports and topics
- ``plans``      complete jobs taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming jobs built on the same operators
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
