"""Per-center activity over the 10-minute window counts of the records topic.

All of these start from the batch window counts, which hold one row per
window and center (at most 144 a day per center), so their per-center
windows stay small however many records the topic holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.changelog import keep_centers
from logtally.plans.inputs import tables
from logtally.plans.reference_sql import DECODED_MESSAGES_CTE, with_ctes
from logtally.plans.topic import topic_window_counts
from logtally.schemas import WINDOW_SECONDS
from logtally.session import materialize

def _ten() -> F.Column:
    return F.expr("INTERVAL 10 MINUTES")


def _center_counts(spark: SparkSession, folder: str) -> DataFrame:
    # Materialized: one row per window and center, read by several branches.
    return materialize(topic_window_counts(spark, folder).where(F.col("center").isNotNull()))


def _slot(start: str = "start"):
    """Index of a window since the epoch."""
    return F.floor(F.unix_seconds(start) / WINDOW_SECONDS)


def busiest_windows_top5(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each center's ``k`` busiest windows, ties by earlier start."""
    counts = _center_counts(spark, folder)
    w = Window.partitionBy("center").orderBy(F.col("log_count").desc(), F.col("start").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("center", "rank", "start", "log_count")


def quiet_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with no records for a chart center, between its first and last active one.

    Days are listed first, then the windows of each day, so that a single time far in the
    future does not make one huge array.
    """
    counts = keep_centers(_center_counts(spark, folder), tables(spark, folder).chart_series)
    span = counts.groupBy("center").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    days = span.select("*", F.explode(F.sequence(F.date_trunc("day", "first"), F.col("last"), F.make_dt_interval(days=F.lit(1)))).alias("day"))
    last_of_day = F.col("day") + F.make_dt_interval(days=F.lit(1)) - _ten()
    windows = days.select(
        "center", "first", "last", F.explode(F.sequence(F.col("day"), last_of_day, _ten())).alias("start")
    )
    inside = windows.where((F.col("start") > F.col("first")) & (F.col("start") < F.col("last"))).select("center", "start")
    return inside.join(counts.select("center", "start"), ["center", "start"], "left_anti")


def window_count_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each center's count from its previous active window."""
    counts = _center_counts(spark, folder)
    w = Window.partitionBy("center").orderBy("start")
    out = counts.select(
        "center",
        "start",
        "log_count",
        F.lag("start").over(w).alias("prev_start"),
        F.lag("log_count").over(w).alias("prev_count"),
    )
    return out.withColumn("delta", F.col("log_count") - F.col("prev_count"))


def running_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each center's records through each UTC day."""
    counts = _center_counts(spark, folder).withColumn("day", F.to_date("start"))
    w = Window.partitionBy("center", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "center", "start", "day", "log_count", F.sum("log_count").over(w).cast("bigint").alias("running")
    )


def center_active_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive active windows per center."""
    counts = _center_counts(spark, folder)
    w = Window.partitionBy("center").orderBy("start")
    island = _slot() - F.row_number().over(w)
    spells = counts.withColumn("_island", island).groupBy("center", "_island").agg(
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("log_count").cast("bigint").alias("records"),
    )
    return spells.drop("_island")


def window_count_anomalies(
    spark: SparkSession, folder: str, history: int = 144, min_history: int = 36,
    sigmas: float = 3.0, min_count: int = 5,
) -> DataFrame:
    """Windows whose count is far above the center's recent level.

    The recent level is the mean and population standard deviation of the
    previous ``history`` windows (fewer after the center's first one); a
    window needs at least ``min_history`` earlier windows to be judged. Windows
    without records count 0 and are never stored: they only add to the number
    of windows that the sums are divided by.
    """
    counts = _center_counts(spark, folder).withColumn("slot", _slot())
    center = Window.partitionBy("center")
    recent = center.orderBy("slot").rangeBetween(-history, -1)
    earlier = F.col("slot") - F.min("slot").over(center)
    scored = counts.select(
        "center", "start", "log_count", earlier.alias("earlier"), F.least(earlier, F.lit(history)).alias("n"),
        F.coalesce(F.sum("log_count").over(recent), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("log_count") * F.col("log_count")).over(recent), F.lit(0)).alias("squares"),
    ).where(F.col("earlier") >= min_history)
    spread = F.sqrt((F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / F.col("n")
    level = scored.select("center", "start", "log_count", (F.col("total") / F.col("n")).alias("mean"),
                          spread.alias("stddev"))
    return level.where(
        (F.col("log_count") > F.col("mean") + sigmas * F.col("stddev")) & (F.col("log_count") >= min_count)
    )


def forecast_window_counts(spark: SparkSession, folder: str, days: int = 1) -> DataFrame:
    """Forecast each center's 10-minute counts for the ``days`` after the topic's last record."""
    return seasonal_forecast(_center_counts(spark, folder), days)


def seasonal_forecast(counts: DataFrame, days: int = 1) -> DataFrame:
    """Slot-of-day mean times weekday factor, from the midnight after the newest window on.

    A center's history runs from its first to its last active window. The mean
    of a slot (144 a day) is over all its occurrences in the history, absent
    windows counting 0. A weekday's factor is its records over those that the
    slot means lead one to expect in the parts of that weekday the history
    covers, so days that are only partly covered do no harm. How often each of
    the week's 1,008 windows occurs follows from the two ends of the history;
    no empty window is ever built.
    """
    week = 7 * 144
    placed = counts.withColumn("index", _slot()).withColumn("place", F.pmod("index", F.lit(week)))
    span = placed.groupBy("center").agg(F.min("index").alias("low"), F.max("index").alias("high"))
    places = span.select("center", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(week - 1))).alias("place"))
    times = F.floor((F.col("high") - F.col("place")) / week) - F.floor((F.col("low") - 1 - F.col("place")) / week)
    records = placed.groupBy("center", "place").agg(F.sum("log_count").alias("records"))
    seen = places.join(records, ["center", "place"], "left").select(
        "center", "place", times.alias("times"), F.coalesce("records", F.lit(0)).alias("records"),
        (F.col("place") % 144).alias("slot"), F.floor(F.col("place") / 144).alias("weekday"),
    )
    slot = Window.partitionBy("center", "slot")
    seen = seen.withColumn("slot_mean", F.coalesce(
        F.try_divide(F.sum("records").over(slot), F.sum("times").over(slot)), F.lit(0.0)))
    weekday = Window.partitionBy("center", "weekday")
    expected = F.sum(F.col("slot_mean") * F.col("times")).over(weekday)
    factor = F.coalesce(F.try_divide(F.sum("records").over(weekday), expected), F.lit(1.0))
    model = seen.select("center", "place", (F.col("slot_mean") * factor).alias("forecast"))

    first_day = F.date_add(F.to_date(F.max("start")), 1).cast("timestamp")
    target = counts.agg(first_day.alias("first")).where(F.col("first").isNotNull()).select(F.explode(
        F.sequence("first", F.col("first") + F.expr(f"INTERVAL {days * 1440 - 10} MINUTES"), _ten())
    ).alias("start"))
    target = target.withColumn("place", F.pmod(_slot(), F.lit(week)))
    return target.join(model, "place").select("center", "start", (F.col("start") + _ten()).alias("end"), "forecast")


# DuckDB reference SQL for the jobs above.
_COUNTS = with_ctes(
    DECODED_MESSAGES_CTE,
    body=""", counts AS (
  SELECT time_bucket(INTERVAL 10 MINUTES, entry_time) AS "start",
         time_bucket(INTERVAL 10 MINUTES, entry_time) + INTERVAL 10 MINUTES AS "end",
         center, count(*) AS log_count
  FROM events WHERE entry_time IS NOT NULL AND center IS NOT NULL GROUP BY ALL)
""",
)

BUSIEST_WINDOWS_TOP5_SQL = _COUNTS + """SELECT center, rank, "start", log_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY center ORDER BY log_count DESC, "start") AS INTEGER) AS rank
  FROM counts) WHERE rank <= 5"""

WINDOW_COUNT_DELTAS_SQL = _COUNTS + """SELECT center, "start", log_count,
       lag("start") OVER w AS prev_start, lag(log_count) OVER w AS prev_count,
       log_count - lag(log_count) OVER w AS delta
FROM counts WINDOW w AS (PARTITION BY center ORDER BY "start")"""

RUNNING_DAILY_TOTALS_SQL = _COUNTS + """SELECT center, "start", CAST("start" AS DATE) AS day, log_count,
       sum(log_count) OVER (PARTITION BY center, CAST("start" AS DATE) ORDER BY "start") AS running
FROM counts"""

CENTER_ACTIVE_SPELLS_SQL = _COUNTS + """SELECT center, min("start") AS first_start, max("end") AS last_end,
       count(*) AS windows, sum(log_count) AS records
FROM (SELECT *, epoch("start") / 600 - row_number() OVER (PARTITION BY center ORDER BY "start") AS island FROM counts)
GROUP BY center, island"""

QUIET_WINDOWS_SQL = _COUNTS + """SELECT g.center, g."start" FROM (
  SELECT center, unnest(generate_series(min("start") + INTERVAL 10 MINUTES, max("start") - INTERVAL 10 MINUTES,
                                        INTERVAL 10 MINUTES)) AS "start"
  FROM counts WHERE center IN (SELECT label FROM chart_series) GROUP BY center) g
ANTI JOIN counts c ON c.center = g.center AND c."start" = g."start"
"""
