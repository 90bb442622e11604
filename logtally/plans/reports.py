"""Reports on the published totals and on how fast records and totals arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.changelog import KEY, latest_totals
from logtally.operators.records import decode_messages, with_event_time
from logtally.operators.totals import decode_totals
from logtally.plans.inputs import tables


def _ms_between(earlier: str, later: str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1000)


def totals_settle_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per center, how long after a window's end its published total still changes.

    A total settles with the first message that carries its final count, so
    messages sent again do not matter. Messages without a readable window end
    are left out.
    """
    log = decode_totals(tables(spark, folder).totals_history, keep=("offset", "published_at"))
    per_count = log.where(F.col("end").isNotNull()).groupBy(*KEY, "log_count").agg(
        F.min_by("published_at", "offset").alias("first_at"), F.max("offset").alias("last")
    )
    settled = per_count.groupBy(*KEY).agg(F.max_by("first_at", "last").alias("settled_at"))
    return settled.withColumn("delay", _ms_between("end", "settled_at")).groupBy("center").agg(
        F.count("*").alias("windows"),
        F.count_if(F.col("delay") > 0).alias("after_end"),
        *[
            F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)").cast("long").alias(name)
            for name, share in (("p50_ms", 0.5), ("p95_ms", 0.95))
        ],
        F.max("delay").alias("max_ms"),
    )


def daily_center_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and center: records, share of the day, busiest window and change from the day before.

    ``change`` is null when the center has no window on the calendar day before.
    """
    latest = latest_totals(decode_totals(tables(spark, folder).totals_history), seq="offset")
    busiest = F.max(F.struct("log_count", (-F.unix_micros("start")).alias("earliest"), "start"))
    days = (
        latest.where(F.col("start").isNotNull())
        .groupBy(F.to_date("start").alias("day"), "center")
        .agg(F.sum("log_count").alias("records"), busiest.alias("peak"))
    )
    day_before = Window.partitionBy("center").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    return days.select(
        "day", "center", "records",
        F.try_divide("records", F.sum("records").over(Window.partitionBy("day"))).alias("share"),
        F.col("peak.start").alias("peak_start"), F.col("peak.log_count").alias("peak_count"),
        (F.col("records") - F.sum("records").over(day_before)).alias("change"),
    )


def file_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, the delay between a file's newest valid line and its last line's first arrival.

    Lines sent again later change nothing. Files without a valid time are left out.
    """
    sent = decode_messages(tables(spark, folder).sent_records, keep=("host", "file_id", "line_no", "published_at"))
    lines = with_event_time(sent).groupBy("host", "file_id", "line_no").agg(
        F.min("published_at").alias("arrived"), F.max("entry_time").alias("entry_time")
    )
    files = lines.groupBy("host", "file_id").agg(
        F.max("arrived").alias("arrived"), F.max("entry_time").alias("newest")
    )
    lag = _ms_between("newest", "arrived")
    return files.where(F.col("newest").isNotNull()).groupBy("host").agg(
        F.count("*").alias("files"), F.median(lag).alias("median_ms"), F.max(lag).alias("max_ms")
    )
