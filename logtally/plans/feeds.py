"""Readers of topics that run on: the totals feed, its compacted form, lines without resends, silence alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.changelog import KEY
from logtally.operators.totals import decode_totals
from logtally.plans.inputs import tables
from logtally.session import fresh_dir, use_utc
from logtally.sources.tables import stream_table
from logtally.streaming.feed import start_feed
from logtally.streaming.resends import start_without_resends
from logtally.streaming.silence import read_silences, start_silence_alerts


def follow_totals_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals changelog from its first message; each message with what it adds to its total."""
    use_utc(spark)
    root = fresh_dir(spark, "totals_feed")
    changelog = stream_table(spark, folder, "totals_history").select("offset", "value")
    start_feed(changelog, f"{root}/messages", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/messages")


def compact_changelog(changelog: DataFrame, path: str) -> DataFrame:
    """Write a snapshot of ``changelog`` to ``path``; returns what new readers get (:func:`read_compacted`).

    The fence is midnight (UTC) before the newest message. Of the messages before it, the last one
    of each window and center stays, and every one that cannot be decoded. The fence is written into
    each row, so snapshot and fence cannot come apart.
    """
    newest = changelog.select(F.max("published_at")).scalar()
    fence = F.date_trunc("day", newest)
    decoded = decode_totals(
        changelog.where(F.col("published_at") < fence), keep=("offset", "partition", "published_at", "batch_id", "value")
    )
    readable = F.col("start").isNotNull() & F.col("end").isNotNull() & F.col("log_count").isNotNull()
    message = F.struct("offset", "partition", "published_at", "batch_id", "value")
    # An unreadable message is a group of its own.
    latest = decoded.groupBy(*KEY, F.when(~readable, F.col("offset")).alias("own")).agg(
        F.max_by(message, "offset").alias("message")
    )
    latest.select("message.*", fence.alias("fence")).write.parquet(path)
    return read_compacted(changelog, path)


def read_compacted(changelog: DataFrame, path: str) -> DataFrame:
    """The snapshot at ``path``, then all messages of ``changelog`` from its fence on; ``tail`` marks these.

    ``changelog`` may be newer than the snapshot, and may have lost what lies before the fence.
    """
    snapshot = changelog.sparkSession.read.parquet(path)
    fence = snapshot.select(F.max("fence")).scalar()
    # Without older messages there is no snapshot, and all messages are the tail.
    tail = changelog.where(F.coalesce(F.col("published_at") >= fence, F.lit(True)))
    return snapshot.drop("fence").withColumn("tail", F.lit(False)).unionByName(tail.withColumn("tail", F.lit(True)))


def compacted_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Shrink the totals changelog to a snapshot and the messages after it; the messages that stay."""
    compacted = compact_changelog(tables(spark, folder).totals_history, fresh_dir(spark, "changelog_snapshot"))
    return compacted.select("offset", "value", "tail")


def stream_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each log line on once, although the ingest sends some again; the messages passed on."""
    use_utc(spark)
    root = fresh_dir(spark, "without_resends")
    sent = stream_table(spark, folder, "sent_records").select("offset", "published_at", "file_id", "line_no", "value")
    start_without_resends(sent, f"{root}/lines", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/lines")


def quiet_center_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert for each center that has been silent for ten minutes, and note when it is back."""
    use_utc(spark)
    root = fresh_dir(spark, "silences")
    start_silence_alerts(stream_table(spark, folder, "log_messages"), root).awaitTermination()
    return read_silences(spark, root)


# DuckDB reference SQL.
_HISTORY = """WITH log AS (
  SELECT "offset", value, published_at, CAST(json_extract_string(value, '$.start') AS TIMESTAMPTZ) AS "start",
         CAST(json_extract_string(value, '$.end') AS TIMESTAMPTZ) AS "end", json_extract_string(value, '$.center') AS center,
         CAST(json_extract(value, '$.log_count') AS BIGINT) AS log_count FROM totals_history)
"""

FOLLOW_TOTALS_FEED_SQL = _HISTORY + """SELECT "offset", value, "start", "end", center,
       log_count - coalesce(lag(log_count) OVER (PARTITION BY "start", "end", center ORDER BY "offset"), 0) AS added
FROM log"""

COMPACTED_CHANGELOG_SQL = _HISTORY + """, fenced AS (
  SELECT *, published_at >= (SELECT date_trunc('day', max(published_at)) FROM log) AS tail FROM log)
SELECT "offset", value, tail FROM fenced
QUALIFY tail OR "offset" = max("offset") OVER (PARTITION BY tail, "start", "end", center)"""
