"""Jobs over the archive table (log_archive)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.text import escape_breaks, restore_breaks
from logtally.operators.duplicates import repeated_groups
from logtally.operators.records import format_archive_lines
from logtally.plans.inputs import tables
from logtally.schemas import ARCHIVE_COLUMNS, ROWS_PER_FILE
from logtally.session import fresh_dir
from logtally.sources.archive import append_parquet, read_parquet, register_view
from logtally.sources.sinks import write_text_files

# Leading and trailing Unicode white space, for center-name normalisation.
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archive, registered as the SQL view ``logs``."""
    archive = tables(spark, folder).log_archive.select(*ARCHIVE_COLUMNS)
    return register_view(archive, "logs")


def archive_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive partitioned by event day; rows per day partition.

    The count is read back from the written table, where it comes from the
    partition column alone.
    """
    target = fresh_dir(spark, "archive_by_day")
    append_parquet(tables(spark, folder).log_archive, target)
    written = read_parquet(spark, target)
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def archive_day_range_scan(
    spark: SparkSession, folder: str, first: str = "2025-03-05", last: str = "2025-03-07"
) -> DataFrame:
    """Archive rows of the days ``first`` to ``last``, both included.

    The archive is written partitioned by day; the filter on ``day`` lets the
    scan open only the partitions of the range. A scan of any other file fails the query.
    """
    target = fresh_dir(spark, "archive_by_day")
    append_parquet(tables(spark, folder).log_archive, target)
    in_range = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    file = F.col("_metadata.file_path")
    rows = read_parquet(spark, target).where(in_range).select("day", *ARCHIVE_COLUMNS, file.alias("file"))
    scanned = F.regexp_extract("file", "/day=([^/]+)/", 1).try_cast("date")
    outside = F.raise_error(F.concat(F.lit("a file outside the days was scanned: "), "file")).cast("date")
    return rows.select(F.when(scanned.between(first, last), F.col("day")).otherwise(outside).alias("day"), *ARCHIVE_COLUMNS)


def format_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows rendered in the generator's aligned line layout."""
    return format_archive_lines(tables(spark, folder).log_archive)


def export_archive_text(spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Export the archive as text files of at most ``rows_per_file`` lines; read them back.

    In the files, a line break inside a row is written as ``\\n`` or ``\\r`` and
    a backslash as two, so every row is one line.
    """
    target = fresh_dir(spark, "archive_text")
    rows = format_log_lines(spark, folder)
    write_text_files(rows.select(escape_breaks("value").alias("value")), target, rows_per_file)
    return spark.read.option("lineSep", "\n").text(target).select(restore_breaks("value").alias("value"))


def level_mix_per_center(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per center and level, and each level's share of its center."""
    archive = tables(spark, folder).log_archive
    per = archive.groupBy("log_center", "log_level").agg(F.count(F.lit(1)).alias("rows"))
    center_total = F.sum("rows").over(Window.partitionBy("log_center"))
    return per.withColumn("share", F.col("rows") / center_total)


def daily_archive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct rows per calendar day and center.

    Distinct rows are counted in two aggregations (first per distinct row,
    then per day and center), which keeps nulls equal to nulls and lets
    both steps combine partially before their exchange.
    """
    archive = tables(spark, folder).log_archive.where(F.col("log_time_stamp").isNotNull())
    day = F.to_date("log_time_stamp").alias("day")
    per_row = archive.groupBy(day, *ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("day", "log_center").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def archive_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive rows stored more than once, with their copy count."""
    archive = tables(spark, folder).log_archive.select(*ARCHIVE_COLUMNS)
    return repeated_groups(archive, list(ARCHIVE_COLUMNS)).select(*ARCHIVE_COLUMNS, "copies")


def center_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Center names that differ only by letter case or surrounding white space."""
    archive = tables(spark, folder).log_archive.where(F.col("log_center").isNotNull())
    per = archive.groupBy("log_center").agg(F.count(F.lit(1)).alias("rows"))
    norm = F.lower(F.regexp_replace("log_center", SURROUNDING_SPACE, ""))
    per = per.withColumn("norm", norm)
    variants = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return per.withColumn("_v", variants).where(F.col("_v") >= 2).select("norm", "log_center", "rows")


def search_archive(
    spark: SparkSession,
    folder: str,
    term: str = "lag",
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Archive rows in ``[start, end)`` whose content contains ``term``, ignoring case.

    The time bounds are plain column predicates, which skip row groups. Partitions by day are
    skipped only by a filter on ``day``.
    """
    archive = tables(spark, folder).log_archive
    cond = F.col("log_time_stamp").isNotNull()
    if start is not None:
        cond = cond & (F.col("log_time_stamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("log_time_stamp") < F.lit(end).cast("timestamp_ntz"))
    hit = F.lower(F.col("log_content")).contains(F.lower(F.lit(term)))
    return archive.where(cond & hit).select(*ARCHIVE_COLUMNS)


# DuckDB reference SQL for the jobs above.
ARCHIVE_SCAN_SQL = "SELECT log_time_stamp, log_level, log_center, log_content FROM log_archive"

ARCHIVE_DAILY_PARTITIONS_SQL = (
    "SELECT CAST(log_time_stamp AS DATE) AS day, count(*) AS rows FROM log_archive GROUP BY 1"
)

FORMAT_LOG_LINES_SQL = """SELECT strftime(log_time_stamp, '%Y-%m-%d %H:%M:%S.%g') || ' '
       || CASE WHEN length(log_level) >= 6 THEN log_level ELSE lpad(log_level, 6, ' ') END || ' '
       || CASE WHEN length(log_center) >= 9 THEN log_center ELSE lpad(log_center, 9, ' ') END || ' '
       || log_content AS value
FROM log_archive
WHERE log_time_stamp IS NOT NULL AND log_level IS NOT NULL AND log_center IS NOT NULL AND log_content IS NOT NULL"""

EXPORT_ARCHIVE_TEXT_SQL = FORMAT_LOG_LINES_SQL

LEVEL_MIX_PER_CENTER_SQL = """SELECT log_center, log_level, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY log_center) AS share
FROM log_archive GROUP BY log_center, log_level"""

DAILY_ARCHIVE_COUNTS_SQL = """SELECT day, log_center, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT CAST(log_time_stamp AS DATE) AS day, log_time_stamp, log_level, log_center, log_content, count(*) AS n
  FROM log_archive WHERE log_time_stamp IS NOT NULL GROUP BY ALL)
GROUP BY day, log_center"""

ARCHIVE_DUPLICATE_ROWS_SQL = """SELECT log_time_stamp, log_level, log_center, log_content, count(*) AS copies
FROM log_archive GROUP BY ALL HAVING count(*) > 1"""

SEARCH_ARCHIVE_SQL = """SELECT log_time_stamp, log_level, log_center, log_content FROM log_archive
WHERE log_time_stamp IS NOT NULL AND contains(lower(log_content), 'lag')"""
