"""The long-running jobs: ingest, archive and windowed totals.

Each job is a Structured Streaming query with its own checkpoint folder, so
a restart resumes its source position, watermark and state. Triggers default
to ``availableNow`` (process what is there, then stop); pass
``{"processingTime": "10 seconds"}`` to keep a job running.

* :func:`start_ingest` turns log files into JSON record messages on a topic
  and short lines into a rejects table.
* :func:`start_archive` validates record messages strictly and appends the
  valid ones as typed rows to a day-partitioned archive; the rest go to a
  rejects table with their raw value.
* :func:`start_totals` counts records per 10-minute window and center under
  a 1-second watermark and publishes the keys each micro-batch changed, with
  cumulative counts, to a changelog.
* :func:`start_all` runs the three together and stops them all when one
  fails.

Folder topics and tables are written by Spark's file sink (exactly once per
batch). The changelog is written with ``foreachBatch`` into one folder per
batch id, overwritten on a retry, so a retried batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.records import (
    check_messages,
    decode_messages,
    encode_records,
    parse_lines,
    parse_rejects,
    with_event_time,
)
from logtally.operators.totals import encode_totals
from logtally.schemas import ARCHIVE_COLUMNS, ERROR_LEVELS, WATERMARK_DELAY, WINDOW
from logtally.sources.archive import with_day
from logtally.sources.logdir import read_log_dir
from logtally.sources.topics import read_folder_topic, write_folder_topic

# Columns of a folder records topic written by the ingest job.
RECORDS_TOPIC_SCHEMA = "path string, line_no int, value string"


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def start_ingest(
    spark: SparkSession,
    log_dir: str,
    topic: str,
    rejects: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
    keep: tuple[str, ...] = ("path", "line_no"),
) -> dict[str, StreamingQuery]:
    """Log files to record messages (``topic``) and short lines to ``rejects``.

    ``lines`` may be any stream of numbered lines with a ``value`` column and
    the columns ``keep`` that locate a line; by default the text files of
    ``log_dir`` are read.

    Two queries read the directory, each with its own checkpoint below
    ``checkpoint``; each remembers the files it has read, so no file is sent
    twice across restarts.
    """
    if lines is None:
        lines = read_log_dir(spark, log_dir, True, max_files_per_trigger)
    records = encode_records(parse_lines(lines, keep=keep), keep=keep)
    bad = parse_rejects(lines, keep=keep)
    return {
        "ingest": write_folder_topic(records, topic, f"{checkpoint}/records", _trigger(trigger)),
        "ingest_rejects": write_folder_topic(bad, rejects, f"{checkpoint}/rejects", _trigger(trigger)),
    }


def start_archive(
    spark: SparkSession,
    topic: str,
    archive: str,
    rejects: str,
    checkpoint: str,
    trigger: dict | None = None,
    messages: DataFrame | None = None,
    schema: str = RECORDS_TOPIC_SCHEMA,
    keep: tuple[str, ...] = (),
    max_files_per_trigger: int | None = None,
) -> dict[str, StreamingQuery]:
    """Record messages to typed archive rows (by day) and rejects (raw value, reason).

    ``messages`` may be any streaming DataFrame with a ``value`` column (a
    Kafka topic, say); by default the folder ``topic`` is read with
    ``schema``. ``keep`` names source columns (such as ``offset``) to carry
    into the archive rows and rejects for lineage.
    """
    def source() -> DataFrame:
        if messages is not None:
            return messages
        return read_folder_topic(spark, topic, schema, max_files_per_trigger=max_files_per_trigger)

    def checked() -> DataFrame:
        src = source()
        if "offset" not in src.columns:
            src = src.withColumn("offset", F.lit(None).cast("bigint"))
        return check_messages(src, keep=keep)

    rows = with_day(checked().where(F.col("reason").isNull()).select(*keep, *ARCHIVE_COLUMNS))
    bad = checked().where(F.col("reason").isNotNull()).select("offset", *[c for c in keep if c != "offset"], "value", "reason")
    return {
        "archive": write_folder_topic(rows, archive, f"{checkpoint}/archive", _trigger(trigger), ("day",)),
        "archive_rejects": write_folder_topic(bad, rejects, f"{checkpoint}/rejects", _trigger(trigger)),
    }


def windowed_totals(
    messages: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY, errors_only: bool = False
) -> DataFrame:
    """Streaming count per window and center under an event-time watermark.

    The watermark is taken over every decoded message with a time. With
    ``errors_only`` the count is of ERROR and FATAL messages, as a
    conditional count so the watermark still sees all messages.
    """
    events = with_event_time(decode_messages(messages, keep=()))
    timed = events.where(F.col("entry_time").isNotNull()).withWatermark("entry_time", delay)
    if errors_only:
        agg = F.count(F.when(F.col("logLevel").isin(*ERROR_LEVELS), F.lit(1))).alias("log_count")
    else:
        agg = F.count(F.lit(1)).alias("log_count")
    counted = timed.groupBy(F.window("entry_time", window).alias("w"), "center").agg(agg)
    return counted.select(
        F.col("w.start").alias("start"), F.col("w.end").alias("end"), "center", "log_count"
    )


def changelog_writer(path: str, drop_zero: bool = False) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: the batch's changed totals as JSON in ``path/batch_id=N``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("log_count") > 0) if drop_zero else batch
        encode_totals(rows).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return publish


def start_totals(
    spark: SparkSession,
    topic: str,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    messages: DataFrame | None = None,
    errors_only: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Windowed totals of the records topic, published in update mode to ``changelog``."""
    src = messages if messages is not None else read_folder_topic(
        spark, topic, RECORDS_TOPIC_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    totals = windowed_totals(src, errors_only=errors_only)
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changelog, drop_zero=errors_only))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """A folder changelog: value and seq (its batch id; a key appears once per batch)."""
    return spark.read.parquet(changelog).select("value", F.col("batch_id").cast("bigint").alias("seq"))


def start_all(
    spark: SparkSession, log_dir: str, root: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, StreamingQuery]:
    """Ingest, archive and totals from ``log_dir``; every folder and checkpoint below ``root``.

    With the default ``availableNow`` trigger the ingest finishes before its
    consumers start, so they see every record it wrote in this run.
    """
    queries = start_ingest(
        spark, log_dir, f"{root}/records", f"{root}/line_rejects", f"{root}/_checkpoints/ingest", trigger,
        max_files_per_trigger,
    )
    if trigger is None:
        await_all(queries)
    queries.update(
        start_archive(spark, f"{root}/records", f"{root}/archive", f"{root}/message_rejects",
                      f"{root}/_checkpoints/archive", trigger)
    )
    queries["totals"] = start_totals(
        spark, f"{root}/records", f"{root}/totals", f"{root}/_checkpoints/totals", trigger
    )
    return queries


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for every query; as soon as one fails, stop the others and raise its error."""
    try:
        while running := [q for q in queries.values() if q.isActive]:
            _raise_failure(queries)
            running[0].awaitTermination(1)
        _raise_failure(queries)
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()


def _raise_failure(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        if q.exception() is not None:
            raise q.exception()


def run_until_failure(spark: SparkSession, queries: dict[str, StreamingQuery]) -> None:
    """Block until any query ends; then stop all of them, re-raising a failure."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
