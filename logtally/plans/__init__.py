"""Ready-made jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables from ``tables_dir`` (one Parquet dataset per
table), composes operators, and returns the result lazily. Jobs that must
leave a table behind (an archive, a topic, a rejects table) write it below
the session's shared checkpoint folder and return a read of what they wrote.
"""
