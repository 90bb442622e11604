"""logtally: log ingest, validation, archiving and event-time totals on Spark.

The package turns text log files and JSON record topics into typed archive
rows and per-center windowed counts. Every operator is a DataFrame transform
built from Spark SQL built-ins, so the same code runs as a batch backfill over
whole tables and inside Structured Streaming queries.

Layout:

* ``functions`` - column expressions (tokenizing, JSON, time parsing, text).
* ``operators`` - DataFrame -> DataFrame transforms.
* ``sources``   - readers and writers: tables, log directories, topics, archive.
* ``streaming`` - the long-running jobs and an exact batch replay of their
  micro-batch watermark semantics.
* ``plans``     - ready-made jobs of the form ``job(spark, tables_dir)`` that
  read the input tables and return the result DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
