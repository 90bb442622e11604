"""Shared starting points of the jobs: decoded topic messages, parsed file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.records import (
    decode_messages,
    parse_lines,
    published_files,
    published_lines,
    with_event_time,
)
from logtally.session import use_utc
from logtally.sources.tables import Tables
from logtally.streaming.replay import minute_of


def tables(spark: SparkSession, folder: str) -> Tables:
    """The input tables of ``folder``, on a UTC session."""
    use_utc(spark)
    return Tables(spark, folder)


def topic_events(t: Tables) -> DataFrame:
    """Records-topic messages decoded leniently, with ``entry_time`` and ``batch``.

    Columns: offset, published_at, batch (broker minute), time, logLevel,
    center, content, entry_time.
    """
    decoded = decode_messages(t.log_messages, keep=("offset", "published_at"))
    return with_event_time(decoded).withColumn("batch", minute_of(F.col("published_at")))


def file_lines(t: Tables) -> DataFrame:
    """Lines of published log files: file_id, line_no, value."""
    return published_lines(t.log_files, t.log_lines)


def file_records(t: Tables) -> DataFrame:
    """Records parsed from published lines, with ``entry_time``."""
    return with_event_time(parse_lines(file_lines(t)))


def published(t: Tables) -> DataFrame:
    """The published files of the listing."""
    return published_files(t.log_files)
