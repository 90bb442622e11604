"""Named Parquet tables in one folder.

Each input table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are
lazy, so Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Follow the table ``name``: its files as a stream, each read once per checkpoint."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A stream takes a plain path for a folder; as a pattern it may also name a single file.
    return spark.readStream.schema(schema).parquet(path.removesuffix("t") + "[t]")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).log_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
