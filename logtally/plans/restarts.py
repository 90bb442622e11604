"""The streaming jobs run as in production: fed bit by bit, and stopped and started in between.

The tables hold the log directory and the records topic as rows. Spark writes them once as
folders in order of arrival, in a few parts. After each part the jobs run on their
checkpoints until they have caught up. What they wrote over all runs is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.changelog import KEY
from logtally.operators.records import published_files
from logtally.operators.sequence import chunked_prefix
from logtally.operators.totals import TOTALS_JSON_OPTIONS
from logtally.plans.inputs import tables
from logtally.schemas import ARCHIVE_COLUMNS
from logtally.session import fresh_dir, materialize
from logtally.sources.tables import stream_table
from logtally.sources.topics import read_folder_topic
from logtally.streaming import jobs
from logtally.streaming.batched_totals import by_minute, read_accounts, read_totals, start_batched_totals

MESSAGES = "offset bigint, partition int, published_at timestamp, value string"
LINES = "file_id bigint, place bigint, published_at timestamp, line_no int, value string"
_LINE_KEYS = ("file_id", "place", "published_at", "line_no")


def _fed(rows: DataFrame, order: str, path: str, parts: int) -> Iterator[None]:
    """Append ``rows`` to the folder ``path`` in ``parts`` steps along ``order``; yield after each, and once more."""
    cuts = sorted(set(rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.001))) if parts > 1 else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.where(F.col(order) >= low)
        part = part if high is None else part.where(F.col(order) < high)
        part.write.mode("append").parquet(path)
        yield
    yield  # a start with nothing new must change nothing


def lines_by_arrival(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of published files with their file's ``place`` in order of arrival.

    ``place`` grows from file to file but is not gapless, so no task has to number all files.
    """
    in_order = published_files(files).repartitionByRange("modified_at", "path").sortWithinPartitions("modified_at", "path")
    placed = materialize(in_order.select(
        "file_id", F.monotonically_increasing_id().alias("place"), F.col("modified_at").alias("published_at")
    ), "arrivals")
    return lines.join(placed, "file_id").select(*_LINE_KEYS, "value")


def _ingest(spark: SparkSession, root: str) -> None:
    """Run the ingest on the lines that have arrived."""
    lines = read_folder_topic(spark, f"{root}/lines", LINES)
    jobs.await_all(jobs.start_ingest(
        spark, "", f"{root}/records", f"{root}/line_rejects", f"{root}/checkpoints/ingest", lines=lines, keep=_LINE_KEYS
    ))


def ingest_restart(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Ingest the log directory in several runs on one checkpoint; messages of all runs."""
    t = tables(spark, folder)
    root = fresh_dir(spark, "ingest_restart")
    for _ in _fed(lines_by_arrival(t.log_files, t.log_lines), "place", f"{root}/lines", parts):
        _ingest(spark, root)
    return spark.read.parquet(f"{root}/records").select("file_id", "line_no", "value")


def run_all_streams(spark: SparkSession, folder: str, parts: int = 1) -> DataFrame:
    """Ingest, archive and totals together, each file a batch of its own; the totals they publish.

    The number of Spark jobs depends on ``parts``, not on the files.
    """
    t = tables(spark, folder)
    root = fresh_dir(spark, "all_streams")
    for _ in _fed(lines_by_arrival(t.log_files, t.log_lines), "place", f"{root}/lines", parts):
        _ingest(spark, root)
        _consume(spark, root, lambda: read_folder_topic(spark, f"{root}/records", LINES), "place")
    return read_totals(spark, f"{root}/totals")


def _consume(spark: SparkSession, root: str, messages: Callable[[], DataFrame], place: str) -> None:
    """Run the archive and the totals on a topic with one batch for each file; stop both when one fails."""
    batches = messages().select("published_at", "value", F.col("file_id").alias("batch"), F.col(place).alias("place"))
    queries = jobs.start_archive(
        spark, "", f"{root}/archive", f"{root}/rejects", f"{root}/checkpoints/archive", messages=messages(), keep=("file_id",)
    )
    jobs.await_all(queries | {"totals": start_batched_totals(batches, f"{root}/totals")})


def run_consumers_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run archive and totals on the ingest's output, a file at a time, and account for every message of each file."""
    tables(spark, folder)
    root = fresh_dir(spark, "consumers")
    _consume(spark, root, lambda: stream_table(spark, folder, "sent_records"), "offset")

    archived = spark.read.parquet(f"{root}/archive").select("file_id", F.lit(1).alias("archived"), F.lit(0).alias("rejected"))
    rejected = spark.read.parquet(f"{root}/rejects").select("file_id", F.lit(0).alias("archived"), F.lit(1).alias("rejected"))
    checked = archived.union(rejected).groupBy("file_id").agg(
        F.sum("archived").alias("archived"), F.sum("rejected").alias("rejected")
    )

    def messages(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    late = F.col("late")
    files = read_accounts(spark, f"{root}/totals").groupBy(F.col("batch").alias("file_id")).agg(
        F.min("place").alias("place"), F.max("watermark").alias("watermark"), F.sum("n").alias("messages"),
        messages(~late).alias("counted"), messages(late).alias("late"), messages(late.isNull()).alias("undated"),
        F.lit(1).alias("one"),
    )
    numbered = chunked_prefix(
        materialize(files, "files"), value="one", out="position", order=["place"], chunk=[F.shiftright("place", 24)],
        inclusive=False,
    )
    return numbered.join(checked, "file_id").select(
        "position", "file_id", "watermark", "messages", "archived", "rejected", "counted", "late", "undated"
    )


def correct_late_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected totals for the windows that had closed before a file arrived with more of their messages.

    One row per file, window and center: the file's late messages, and the total with them. The
    corrections are published as changelog messages beside those of the running totals.
    """
    tables(spark, folder)
    root = fresh_dir(spark, "corrections")
    _consume(spark, root, lambda: stream_table(spark, folder, "sent_records"), "offset")
    seen = read_accounts(spark, f"{root}/totals").where(F.col("late").isNotNull())
    per_file = seen.groupBy(F.col("batch").alias("file_id"), "place", *KEY).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late")
    )
    so_far = Window.partitionBy(*KEY).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    corrected = per_file.withColumn("log_count", F.sum("n").over(so_far)).where(F.col("late") > 0)
    corrected = materialize(corrected.select("file_id", "place", *KEY, "late", "log_count"), "late-corrections")
    message = F.to_json(F.struct(*KEY, "log_count"), TOTALS_JSON_OPTIONS)
    corrected.select("place", message.alias("value")).write.parquet(f"{root}/corrections")
    return corrected.drop("place")


def archive_restart(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Archive the records topic in several runs on one checkpoint; rows of all runs."""
    root = fresh_dir(spark, "archive_restart")
    messages = tables(spark, folder).log_messages.select("offset", "partition", "published_at", "value")
    for _ in _fed(messages, "offset", f"{root}/topic", parts):
        jobs.await_all(jobs.start_archive(
            spark, f"{root}/topic", f"{root}/archive", f"{root}/rejects", f"{root}/checkpoint",
            schema=MESSAGES, keep=("offset",),
        ))
    return spark.read.parquet(f"{root}/archive").select("offset", *ARCHIVE_COLUMNS)


def restart_streams(spark: SparkSession, folder: str, parts: int = 6) -> DataFrame:
    """Run the totals in several runs on one checkpoint, which cut minutes in two; final totals."""
    root = fresh_dir(spark, "restart_streams")
    messages = tables(spark, folder).log_messages.select("offset", "partition", "published_at", "value")
    for _ in _fed(messages, "offset", f"{root}/topic", parts):
        topic = read_folder_topic(spark, f"{root}/topic", MESSAGES)
        start_batched_totals(by_minute(topic), f"{root}/totals").awaitTermination()
    return read_totals(spark, f"{root}/totals")
