"""Jobs over the records topic (log_messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.text import words
from logtally.functions.times import window_start
from logtally.operators.duplicates import repeated_groups
from logtally.operators.records import (
    decode_messages,
    validate_messages,
    with_reject_reason,
)
from logtally.operators.totals import encode_totals, error_counts, window_counts
from logtally.plans.inputs import tables, topic_events
from logtally.plans.reference_sql import DECODED_MESSAGES_CTE, with_ctes
from logtally.schemas import ARCHIVE_COLUMNS, WINDOW_SECONDS
from logtally.session import fresh_dir, materialize, use_utc
from logtally.sources.tables import stream_table
from logtally.streaming import jobs


def decode_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded leniently into its four fields."""
    return decode_messages(tables(spark, folder).log_messages)


def validate_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with the strict decoder's result and fields."""
    return validate_messages(tables(spark, folder).log_messages)


def derive_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's decoded time text and parsed event time."""
    return topic_events(tables(spark, folder)).select("offset", "time", "entry_time")


def message_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the archive rejects, counted by first failed check."""
    msgs = tables(spark, folder).log_messages
    reasons = with_reject_reason(msgs.select("value")).select("reason")
    counts = reasons.groupBy("reason").agg(F.count("reason").alias("messages"))
    return counts.where(F.col("messages") > 0)


def archive_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the archiver over the topic: valid messages to the archive, others to a rejects table.

    Both are checkpointed, so a restart archives nothing twice. Archive rows
    keep the offset of their message; invalid messages keep their offset and
    raw value.
    """
    use_utc(spark)
    root = fresh_dir(spark, "archiver")
    jobs.await_all(jobs.start_archive(
        spark, folder, f"{root}/archive", f"{root}/rejects", f"{root}/checkpoint",
        messages=stream_table(spark, folder, "log_messages"), keep=("offset",),
    ))
    return spark.read.parquet(f"{root}/archive").select("offset", *ARCHIVE_COLUMNS)


def topic_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per center and 10-minute event-time window; no lateness rule."""
    return window_counts(topic_events(tables(spark, folder)))


def window_counts_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-minute window, center and level."""
    return window_counts(topic_events(tables(spark, folder)), keys=("center", "logLevel"))


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per center in one-hour tumbling windows."""
    return window_counts(topic_events(tables(spark, folder)), duration="1 hour")


def error_rate_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ERROR and FATAL messages per center and 10-minute window."""
    return error_counts(topic_events(tables(spark, folder)))


def encode_totals_json(spark: SparkSession, folder: str) -> DataFrame:
    """The window totals of the topic as flat JSON changelog messages."""
    return encode_totals(topic_window_counts(spark, folder))


def unknown_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centers outside the chart's five: message count and event-time range."""
    t = tables(spark, folder)
    events = topic_events(t).where(F.col("center").isNotNull())
    labels = t.chart_series.select(F.col("label").alias("_label")).distinct()
    other = events.join(labels, F.col("center") == F.col("_label"), "left_anti")
    return other.groupBy("center").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("entry_time").alias("first_seen"),
        F.max("entry_time").alias("last_seen"),
    )


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once, with copies and offset range."""
    msgs = tables(spark, folder).log_messages.where(F.col("value").isNotNull())
    groups = repeated_groups(
        msgs.select("value", "offset"),
        ["value"],
        [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")],
    )
    return groups.select("value", "copies", "first_offset", "last_offset")


def ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of publish delay per center.

    ``percentile_approx`` with accuracy 10,000 keeps each reported rank
    within 0.01% of the exact one, from mergeable per-partition sketches.
    """
    events = topic_events(tables(spark, folder)).where(
        F.col("entry_time").isNotNull() & F.col("center").isNotNull()
    )
    lag = F.unix_millis("published_at") - F.unix_millis("entry_time")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10_000)
    per = events.groupBy("center").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return per.select(
        "center",
        "messages",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def lag_summaries(events: DataFrame, size: int = 800) -> DataFrame:
    """One summary of the publish delays of each window and center: ``start, center, messages, lags``.

    ``lags`` is a KLL sketch. Sketches of ``size`` items add up to one whose quantiles are within
    half a percent in rank, so summaries of late messages, hours and days need no messages again.
    """
    lag = F.floor((F.unix_micros("published_at") - F.unix_micros("entry_time")) / 1000)
    timed = events.where(F.col("entry_time").isNotNull() & F.col("center").isNotNull())
    return timed.groupBy(window_start(F.col("entry_time"), WINDOW_SECONDS).alias("start"), "center").agg(
        F.count("*").alias("messages"), F.kll_sketch_agg_bigint(lag, size).alias("lags")
    )


def merge_lag_summaries(summaries: DataFrame) -> DataFrame:
    """Delay quantiles of every window, hour and day, from stored summaries alone.

    A window may have several summaries, such as one from each run that found messages of it.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), start.alias("since"))
        for name, start in (("window", F.col("start")), ("hour", F.date_trunc("hour", "start")), ("day", F.date_trunc("day", "start")))
    ]))
    merged = summaries.select("center", "messages", "lags", periods.alias("p")).groupBy(
        "p.period", F.col("p.since").alias("start"), "center"
    ).agg(F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("lags").alias("lags"))
    return merged.select("period", "start", "center", "messages", *[
        F.kll_sketch_get_quantile_bigint("lags", F.lit(share)).alias(name)
        for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))
    ])


def lag_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store a small summary of publish delay per window and center; quantiles of windows, hours and days."""
    summaries = lag_summaries(topic_events(tables(spark, folder)))
    return merge_lag_summaries(materialize(summaries, "lag-summaries"))


def approx_top_centers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Centers holding at least ``share`` of messages with a center.

    Counts per center are exact (a partial count per input partition, then
    one small exchange), which is within any heavy-hitter error bound. The
    total is a scalar subquery over the per-center counts.
    """
    events = topic_events(tables(spark, folder)).where(F.col("center").isNotNull())
    per = events.groupBy("center").agg(F.count(F.lit(1)).alias("approx_count"))
    total = per.select(F.sum("approx_count")).scalar()
    return per.where(F.col("approx_count") >= F.lit(share) * total)


def approx_distinct_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct contents per center and UTC day (HyperLogLog++, 1% error)."""
    events = topic_events(tables(spark, folder)).where(
        F.col("entry_time").isNotNull() & F.col("center").isNotNull() & F.col("content").isNotNull()
    )
    per = events.groupBy("center", F.to_date("entry_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("content", 0.01).alias("_approx"),
    )
    return per.select(
        "center", "day", "messages", F.least("_approx", "messages").cast("bigint").alias("approx_distinct")
    )


def top_content_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words per log level.

    Spark keeps the top ``k`` of each level in every task before the exchange,
    so no task holds all the words of a level.
    """
    events = topic_events(tables(spark, folder)).where(
        F.col("logLevel").isNotNull() & F.col("content").isNotNull()
    )
    exploded = events.select("logLevel", F.explode(words(F.col("content"))).alias("word"))
    counts = exploded.groupBy("logLevel", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("logLevel").orderBy(*order)).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("logLevel", "rank", "word", "occurrences")


# DuckDB reference SQL for the jobs above.
WINDOW_COUNTS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT time_bucket(INTERVAL 10 MINUTES, entry_time) AS "start",
       time_bucket(INTERVAL 10 MINUTES, entry_time) + INTERVAL 10 MINUTES AS "end",
       center, count(*) AS log_count
FROM events WHERE entry_time IS NOT NULL GROUP BY ALL""",
)

WINDOW_COUNTS_BY_LEVEL_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT time_bucket(INTERVAL 10 MINUTES, entry_time) AS "start",
       time_bucket(INTERVAL 10 MINUTES, entry_time) + INTERVAL 10 MINUTES AS "end",
       center, "logLevel", count(*) AS log_count
FROM events WHERE entry_time IS NOT NULL GROUP BY ALL""",
)

HOURLY_COUNTS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT time_bucket(INTERVAL 1 HOUR, entry_time) AS "start",
       time_bucket(INTERVAL 1 HOUR, entry_time) + INTERVAL 1 HOUR AS "end",
       center, count(*) AS log_count
FROM events WHERE entry_time IS NOT NULL GROUP BY ALL""",
)

ERROR_RATE_PER_WINDOW_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT time_bucket(INTERVAL 10 MINUTES, entry_time) AS "start",
       time_bucket(INTERVAL 10 MINUTES, entry_time) + INTERVAL 10 MINUTES AS "end",
       center, count(*) AS total,
       count(*) FILTER (WHERE "logLevel" IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (WHERE "logLevel" IN ('ERROR', 'FATAL')) / count(*) AS error_rate
FROM events WHERE entry_time IS NOT NULL GROUP BY ALL""",
)

DECODE_LOG_JSON_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT "offset", "time", "logLevel", center, content FROM decoded""",
)

DERIVE_EVENT_TIME_SQL = with_ctes(
    DECODED_MESSAGES_CTE, body="""SELECT "offset", "time", entry_time FROM events"""
)

UNKNOWN_CENTERS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT center, count(*) AS messages, min(entry_time) AS first_seen, max(entry_time) AS last_seen
FROM events WHERE center IS NOT NULL AND center NOT IN (SELECT label FROM chart_series)
GROUP BY center""",
)

REPEATED_MESSAGES_SQL = """SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM log_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"""

APPROX_TOP_CENTERS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT center, count(*) AS approx_count FROM events WHERE center IS NOT NULL GROUP BY center
HAVING count(*) >= 0.01 * (SELECT count(*) FROM events WHERE center IS NOT NULL)""",
)

TOP_CONTENT_WORDS_SQL = with_ctes(
    DECODED_MESSAGES_CTE,
    body="""SELECT "logLevel", rank, word, occurrences FROM (
  SELECT "logLevel", word, count(*) AS occurrences,
         CAST(row_number() OVER (PARTITION BY "logLevel" ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM (SELECT "logLevel", lower(unnest(regexp_extract_all(content, '[\\p{L}\\p{Nd}]+'))) AS word
        FROM events WHERE "logLevel" IS NOT NULL AND content IS NOT NULL)
  GROUP BY "logLevel", word) WHERE rank <= 10""",
)
