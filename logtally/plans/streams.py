"""The streaming totals of the records topic, and what their watermark does.

The totals and error counts run as checkpointed streams. The reports on single
batches evaluate the same rule, one broker minute per micro-batch, as batch
plans; see :mod:`logtally.streaming.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.times import window_end, window_start
from logtally.plans.inputs import tables, topic_events
from logtally.schemas import WINDOW_SECONDS
from logtally.plans.reference_sql import DECODED_MESSAGES_CTE, with_ctes
from logtally.session import fresh_dir, materialize, use_utc
from logtally.sources.tables import stream_table
from logtally.streaming.batched_totals import by_minute, read_accounts, read_totals, start_batched_totals
from logtally.streaming.replay import counted, sum_counted, topic_groups, topic_marks


def stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into totals per window and center; the totals its changelog adds up to."""
    return _run_totals(spark, folder)


def replayed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals that the stream must reach, from one batch plan over the topic."""
    return sum_counted(topic_groups(topic_events(tables(spark, folder))))


def _run_totals(spark: SparkSession, folder: str, errors_only: bool = False) -> DataFrame:
    """Publish the changed counts of every batch under a checkpoint, then fold what was published."""
    use_utc(spark)
    root = fresh_dir(spark, "error_totals" if errors_only else "window_totals")
    messages = by_minute(stream_table(spark, folder, "log_messages"))
    start_batched_totals(messages, root, errors_only=errors_only).awaitTermination()
    return read_totals(spark, root)


def guarded_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the totals so that no clock that runs ahead closes windows for everyone else.

    Per window and center: counted and late messages, and those whose event time is after their
    arrival. The latter are counted, but leave the watermark alone.
    """
    use_utc(spark)
    root = fresh_dir(spark, "guarded_totals")
    messages = by_minute(stream_table(spark, folder, "log_messages"))
    start_batched_totals(messages, root, guarded=True, keep_late=True).awaitTermination()
    accounts = read_accounts(spark, root).where(F.col("late").isNotNull())
    return accounts.groupBy("start", "end", "center").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("log_count"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"),
        F.sum("ahead").alias("ahead"),
    )


def stream_single_run_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that one uninterrupted run drops, where each batch is judged by the watermark before the last.

    Spark's own watermark works like this: late rows are filtered by the previous batch's watermark.
    """
    events = topic_events(tables(spark, folder))
    in_order = Window.orderBy("batch")  # one row a minute
    marks = materialize(topic_marks(events)).select("batch", F.lag("watermark").over(in_order).alias("watermark"))
    return _dropped(events, marks)


def stream_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The update-mode changelog: per batch, the keys it changed with cumulative counts.

    Counts are summed per (key, batch) first; the running sum then runs per
    key over its batches, which are few (a window is open for minutes).
    """
    groups = topic_groups(topic_events(tables(spark, folder))).where("counted")
    per_batch = groups.groupBy("batch", "start", "end", "center").agg(F.sum("n").alias("_n"))
    w = Window.partitionBy("start", "end", "center").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_batch.select(
        "batch", "start", "end", "center", F.sum("_n").over(w).cast("bigint").alias("log_count")
    )


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a valid time that the stream drops: their window had closed."""
    events = topic_events(tables(spark, folder))
    return _dropped(events, topic_marks(events))


def _dropped(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Events whose window had closed by the watermark of their batch."""
    timed = events.where(F.col("entry_time").isNotNull()).select(
        "*",
        window_start(F.col("entry_time"), WINDOW_SECONDS).alias("_start"),
        window_end(F.col("entry_time"), WINDOW_SECONDS).alias("_end"),
    )
    dropped = timed.join(marks, "batch", "left").where(~counted(F.col("_end"), F.col("watermark")))
    return dropped.select(
        "offset", "entry_time", "center", F.col("_start").alias("start"), "watermark"
    )


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: watermark in force, messages, counted and dropped.

    One pass counts the messages of each minute and window, those without a time too.
    """
    events = topic_events(tables(spark, folder))
    end = window_end(F.col("entry_time"), WINDOW_SECONDS)
    groups = materialize(events.groupBy("batch", end.alias("end")).agg(
        F.count("*").alias("n"), F.max("entry_time").alias("entry_time")
    ))
    joined = groups.join(topic_marks(groups), "batch", "left")
    has_time, keep = F.col("end").isNotNull(), counted(F.col("end"), F.col("watermark"))
    return joined.groupBy("batch").agg(
        F.first("watermark").alias("watermark"), F.sum("n").alias("messages"),
        F.sum(F.when(has_time & keep, F.col("n")).otherwise(0)).alias("counted"),
        F.sum(F.when(has_time & ~keep, F.col("n")).otherwise(0)).alias("dropped"),
    )


def stream_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ERROR and FATAL counts per window and center, under the totals' watermark."""
    return _run_totals(spark, folder, errors_only=True).withColumnRenamed("log_count", "errors")


def changelog_vs_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the streamed total differs from a batch recount, and by how much.

    Both counts come from the same grouped pass: the recount sums every
    group, the streamed count only the groups the watermark kept.
    """
    groups = topic_groups(topic_events(tables(spark, folder)))
    both = groups.groupBy("start", "end", "center").agg(
        F.sum("n").cast("bigint").alias("batch_count"),
        F.sum(F.when(F.col("counted"), F.col("n")).otherwise(0)).cast("bigint").alias("streamed_count"),
    )
    return both.where(F.col("batch_count") != F.col("streamed_count")).withColumn(
        "lost", F.col("batch_count") - F.col("streamed_count")
    )


# DuckDB reference SQL: the watermark rule stated directly over minute batches.
_MARKED = with_ctes(
    DECODED_MESSAGES_CTE,
    body=""", ev AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, published_at) AS batch,
         time_bucket(INTERVAL 10 MINUTES, entry_time) AS w_start FROM events),
marks AS (
  SELECT batch, max(max(entry_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 1 SECOND AS watermark
  FROM ev GROUP BY batch),
marked AS (
  SELECT ev.*, marks.watermark,
         entry_time IS NOT NULL AND (watermark IS NULL OR w_start + INTERVAL 10 MINUTES > watermark) AS kept
  FROM ev JOIN marks USING (batch))
""",
)

WINDOW_TOTALS_STREAM_SQL = _MARKED + """SELECT w_start AS "start", w_start + INTERVAL 10 MINUTES AS "end", center,
       count(*) AS log_count
FROM marked WHERE kept GROUP BY ALL"""

STREAM_LATE_DATA_SQL = _MARKED + """SELECT "offset", entry_time, center, w_start AS "start", watermark
FROM marked WHERE entry_time IS NOT NULL AND NOT kept"""

WATERMARK_PROGRESS_SQL = _MARKED + """SELECT batch, any_value(watermark) AS watermark, count(*) AS messages,
       count(*) FILTER (WHERE kept) AS counted,
       count(*) FILTER (WHERE entry_time IS NOT NULL AND NOT kept) AS dropped
FROM marked GROUP BY batch"""

STREAM_ERROR_COUNTS_SQL = _MARKED + """SELECT w_start AS "start", w_start + INTERVAL 10 MINUTES AS "end", center,
       count(*) AS errors
FROM marked WHERE kept AND "logLevel" IN ('ERROR', 'FATAL') GROUP BY ALL"""

STREAM_UPDATE_CHANGELOG_SQL = _MARKED + """SELECT batch, "start", "end", center,
       sum(n) OVER (PARTITION BY "start", "end", center ORDER BY batch) AS log_count
FROM (SELECT batch, w_start AS "start", w_start + INTERVAL 10 MINUTES AS "end", center, count(*) AS n
      FROM marked WHERE kept GROUP BY ALL)"""

CHANGELOG_VS_RECOUNT_SQL = _MARKED + """SELECT * FROM (
  SELECT w_start AS "start", w_start + INTERVAL 10 MINUTES AS "end", center,
         count(*) AS batch_count, count(*) FILTER (WHERE kept) AS streamed_count,
         count(*) - count(*) FILTER (WHERE kept) AS lost
  FROM marked WHERE entry_time IS NOT NULL GROUP BY ALL) WHERE lost <> 0"""

GUARDED_WINDOW_TOTALS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body=""", ev AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, published_at) AS batch, time_bucket(INTERVAL 10 MINUTES, entry_time) AS w_start,
         entry_time > CAST(published_at AS TIMESTAMP) AS is_ahead FROM events),
marks AS (
  SELECT batch, max(max(entry_time) FILTER (WHERE NOT is_ahead))
                OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark
  FROM ev GROUP BY batch),
judged AS (SELECT ev.*, coalesce(w_start + INTERVAL 10 MINUTES <= watermark, false) AS is_late
           FROM ev JOIN marks USING (batch) WHERE entry_time IS NOT NULL)
SELECT w_start AS "start", w_start + INTERVAL 10 MINUTES AS "end", center, count(*) FILTER (WHERE NOT is_late) AS log_count,
       count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_ahead) AS ahead
FROM judged GROUP BY ALL""",
)

STREAM_SINGLE_RUN_LATE_DATA_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body=""", ev AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, published_at) AS batch,
         time_bucket(INTERVAL 10 MINUTES, entry_time) AS w_start FROM events),
marks AS (
  SELECT batch, max(max(entry_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                - INTERVAL 1 SECOND AS watermark
  FROM ev GROUP BY batch)
SELECT "offset", entry_time, center, w_start AS "start", watermark
FROM ev JOIN marks USING (batch) WHERE w_start + INTERVAL 10 MINUTES <= watermark""",
)
