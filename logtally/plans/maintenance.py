"""Care for the archive: repair it after restarts, let old rows expire, index it for searches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.records import check_messages
from logtally.plans.inputs import tables
from logtally.schemas import ARCHIVE, ARCHIVE_COLUMNS
from logtally.session import fresh_dir, materialize
from logtally.sources.archive import with_day
from logtally.sources.versions import DayTable
from logtally.sources.word_index import index_new_files, read_index

EXPIRED = "hour timestamp_ntz, log_center string, log_level string, rows long"
_EXPIRED_TABLE = "expired_counts"

# Rows that one array repeats; keeps arrays small where a row has very many copies.
_REPEATS = 4096


def new_archive(spark: SparkSession, rows: DataFrame, name: str = "archive") -> DayTable:
    """A new archive table by day that holds ``rows``."""
    table = DayTable(spark, fresh_dir(spark, name), ARCHIVE)
    table.replace(with_day(rows.select(*ARCHIVE_COLUMNS)), F.lit(True))
    return table


def _row_key() -> Column:
    """128 bits that stand for an archive row: equal rows, and only they, have the same."""
    return F.struct(F.xxhash64(*ARCHIVE_COLUMNS), F.xxhash64(F.lit("second"), *ARCHIVE_COLUMNS)).alias("key")


def archive_differences(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Archive rows that valid ``messages`` form, but that ``archive`` holds more or less often.

    Returns the four columns, ``due`` (messages that form the row) and ``held`` (its copies in
    the archive). Rows that no valid message forms are not compared.

    Both sides are counted by a hash of the row. Texts are read again only for the rows that
    differ, through the offset of one of their messages.
    """
    valid = check_messages(messages).where(F.col("reason").isNull())
    due = valid.select(_row_key(), "offset", F.lit(1).alias("due"), F.lit(0).alias("held"))
    held = archive.select(_row_key(), F.lit(None).cast("long").alias("offset"), F.lit(0).alias("due"), F.lit(1).alias("held"))
    counts = due.unionByName(held).groupBy("key").agg(
        F.min("offset").alias("offset"), F.sum("due").alias("due"), F.sum("held").alias("held")
    )
    differing = materialize(counts.where((F.col("due") > 0) & (F.col("due") != F.col("held"))).drop("key"), "differences")
    rows = check_messages(messages.join(differing.select("offset"), "offset", "left_semi"))
    return rows.join(differing, "offset").select(*ARCHIVE_COLUMNS, "due", "held")


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as the column ``times`` says."""
    blocks = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _REPEATS))).alias("_block"))
    left = F.least(F.lit(_REPEATS), F.col(times) - F.col("_block") * _REPEATS)
    return blocks.select("*", F.explode(F.sequence(F.lit(1), left)).alias("_copy")).drop("_block", "_copy")


def repair(archive: DayTable, messages: DataFrame) -> DataFrame:
    """Bring ``archive`` in line with ``messages``; returns what was wrong (:func:`archive_differences`).

    Only the days with differing rows are written again, in one new version. Afterwards the archive
    is compared once more, and the repair fails if anything still differs.
    """
    found = materialize(archive_differences(messages, archive.read()), "repaired-rows")
    wrong = with_day(found)
    days = [row.day for row in wrong.select("day").distinct().collect()]  # a list of dates
    if not days:
        return found
    touched = F.col("day").isin(days)
    keys = found.select(_row_key())
    others = archive.read().where(touched).withColumn("key", _row_key()).join(keys, "key", "left_anti")
    archive.replace(others.drop("key", "file").unionByName(_repeated(wrong, "due").drop("due", "held")), touched)
    if not archive_differences(messages, archive.read()).isEmpty():
        raise RuntimeError("the archive still differs from its messages after the repair")
    return found


def repair_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the archive after restarts: rows it lacks or has too often, with due and held copies."""
    t = tables(spark, folder)
    return repair(new_archive(spark, t.archive_snapshot), t.sent_records)


def expire(archive: DayTable, cutoff: datetime | str) -> DataFrame:
    """Take the rows before ``cutoff`` out of ``archive``; returns :func:`expired_counts`.

    Their counts are saved first and take effect together with their removal. So a run that
    breaks off in between neither loses nor doubles anything when it is made again. Days before
    the cutoff are dropped without being rewritten. Rows without a time stay.
    """
    limit = F.lit(cutoff).cast("timestamp_ntz")
    # Only the last of these days can hold rows that stay.
    touched = F.col("day") <= F.to_date(limit)
    rows = archive.read().where(touched)
    old = F.col("log_time_stamp") < limit
    counts = rows.where(old).groupBy(
        F.date_trunc("hour", "log_time_stamp").cast("timestamp_ntz").alias("hour"), "log_center", "log_level"
    ).agg(F.count("*").alias("rows"))
    counts = materialize(counts, "expiring")
    if not counts.isEmpty():
        staying = rows.where((F.col("day") == F.to_date(limit)) & ~old)
        archive.replace(staying, touched, beside={_EXPIRED_TABLE: counts})
    return expired_counts(archive)


def expired_counts(archive: DayTable) -> DataFrame:
    """Rows that ever expired from ``archive``, per hour, center and level."""
    saved = archive.beside(_EXPIRED_TABLE, EXPIRED)
    return saved.groupBy("hour", "log_center", "log_level").agg(F.sum("rows").alias("rows"))


def expire_archive(spark: SparkSession, folder: str, cutoff: str = "2025-03-10 00:00:00") -> DataFrame:
    """Take rows before ``cutoff`` out of the archive, and keep their hourly counts per center and level."""
    return expire(new_archive(spark, tables(spark, folder).log_archive), cutoff)


def indexed_archive_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive by word; the rows that hold each word, per day."""
    archive = new_archive(spark, tables(spark, folder).archive_snapshot)
    index = f"{archive.root}/words"
    index_new_files(archive, index)
    found = read_index(archive, index).where(F.col("word").isNotNull())
    return found.groupBy("word", "day").agg(F.sum("rows").alias("rows"))


# DuckDB reference SQL.
INDEXED_ARCHIVE_SEARCH_SQL = r"""SELECT word, day, count(*) AS rows FROM (
  SELECT CAST(log_time_stamp AS DATE) AS day,
         unnest(list_distinct(list_transform(regexp_extract_all(log_content, '[\p{L}\p{Nd}]+'), lambda x: lower(x)))) AS word
  FROM archive_snapshot) GROUP BY ALL"""

EXPIRE_ARCHIVE_SQL = """SELECT CAST(date_trunc('hour', log_time_stamp) AS TIMESTAMP) AS hour, log_center, log_level,
       count(*) AS rows
FROM log_archive WHERE log_time_stamp < TIMESTAMP '2025-03-10 00:00:00' GROUP BY ALL"""
