"""The archive table: append typed rows, read them back.

Two back ends share one schema (``log_time_stamp timestamp_ntz, log_level,
log_center, log_content``):

* Parquet, partitioned by event day, so day-range scans read only their
  partitions. This is the default and the one that scales.
* JDBC, for an existing SQL table. Writes go one connection per partition in
  batches of ``batchsize`` rows; reads can be split on ``log_time_stamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.schemas import ARCHIVE_COLUMNS, ARCHIVE_MAX_CHARS

# Column types for creating the SQL table; level and center are bounded.
JDBC_COLUMN_TYPES = (
    f"log_level VARCHAR({ARCHIVE_MAX_CHARS}), log_center VARCHAR({ARCHIVE_MAX_CHARS})"
)


def with_day(archive: DataFrame) -> DataFrame:
    """Add ``day``: the calendar date of the wall-clock ``log_time_stamp``."""
    return archive.withColumn("day", F.to_date("log_time_stamp"))


def append_parquet(archive: DataFrame, path: str, keep: Sequence[str] = ()) -> None:
    """Append archive rows, and their columns ``keep``, to a Parquet table partitioned by ``day``.

    Rows are gathered by day first, a large day in several tasks, so that a day
    gets a few files of good size and not one from every task.
    """
    rows = with_day(archive.select(*keep, *ARCHIVE_COLUMNS))
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned archive; filters on ``day`` prune partitions."""
    return spark.read.parquet(path)


def append_jdbc(
    archive: DataFrame, url: str, table: str = "logs", properties: dict | None = None,
    batchsize: int = 10_000,
) -> None:
    """Append archive rows to a SQL table over JDBC, in batches."""
    (
        archive.select(*ARCHIVE_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .option("createTableColumnTypes", JDBC_COLUMN_TYPES)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "logs",
    properties: dict | None = None,
    bounds: tuple[str, str] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read the SQL archive; with ``bounds`` the scan is split on ``log_time_stamp``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**(properties or {}))
    )
    if bounds is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", "log_time_stamp")
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()


def register_view(archive: DataFrame, name: str = "logs") -> DataFrame:
    """Expose the archive to ``spark.sql`` as a temporary view."""
    archive.createOrReplaceTempView(name)
    return archive
