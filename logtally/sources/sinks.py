"""Batch table writers.

Tables are Parquet folders. Spark's commit protocol stages each task's
output and publishes it only when the job commits, so a reader never sees a
half-written table, and a lost executor only re-runs its tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as Parquet at ``path``; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_rejects(df: DataFrame, path: str) -> str:
    """Append rejected input (with its location and raw text) to a side table."""
    return write_table(df, path, mode="append")


def write_text_files(lines: DataFrame, path: str, rows_per_file: int) -> str:
    """Write the ``value`` column as text files of at most ``rows_per_file`` lines.

    Each task splits its output into files of bounded size; the commit
    protocol moves files into ``path`` only when the job commits, so every
    visible file is complete.
    """
    lines.select("value").write.option("maxRecordsPerFile", rows_per_file).mode(
        "errorifexists"
    ).text(path)
    return path
