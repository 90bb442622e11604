"""Jobs over the totals changelog (total_updates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import changelog as ops
from logtally.operators.duplicates import repeated_candidates
from logtally.operators.totals import decode_totals, window_counts
from logtally.plans.inputs import tables
from logtally.plans.reference_sql import CHANGELOG_CTE, with_ctes
from logtally.session import fresh_dir
from logtally.schemas import CHART_CENTERS
from logtally.sources.versions import DayTable


def changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded changelog: seq (the offset), start, end, center, log_count, batch_id, value."""
    updates = tables(spark, folder).total_updates
    decoded = decode_totals(updates, keep=("offset", "batch_id", "value"))
    return decoded.withColumnRenamed("offset", "seq")


def decode_totals_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every changelog message decoded, in offset order."""
    return changelog(spark, folder).select("seq", "start", "end", "center", "log_count").orderBy("seq")


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Newest count per window and center."""
    return ops.latest_totals(changelog(spark, folder))


def filter_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest counts of the five chart centers only."""
    return ops.keep_centers(latest_totals(spark, folder), tables(spark, folder).chart_series)


def window_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct window ends with the offset each first appeared at."""
    return ops.window_axis(changelog(spark, folder))


def ordered_axis(spark: SparkSession, folder: str) -> DataFrame:
    """The chart's x axis: window ends numbered by first arrival."""
    return ops.ordered_axis(window_axis(spark, folder))


def center_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per window end, one newest-count column per chart center."""
    log = changelog(spark, folder)
    labels = tables(spark, folder).chart_series
    return ops.center_series(ops.latest_totals(log), ops.window_axis(log), labels)


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows: position on the axis, window end, and the five series."""
    log = changelog(spark, folder)
    labels = tables(spark, folder).chart_series
    axis = ops.window_axis(log)
    series = ops.center_series(ops.latest_totals(log), axis, labels)
    positions = ops.ordered_axis(axis)
    return positions.join(series, "end").select("position", "end", *CHART_CENTERS).orderBy("position")


def changelog_update_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and center: updates, resends, offset range, final count, monotonicity."""
    return ops.update_stats(changelog(spark, folder))


def retried_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches whose messages were published more than once.

    Only batches holding a repeated (batch_id, value) pair can qualify, so
    the exact distinct count runs on those rows alone.
    """
    updates = tables(spark, folder).total_updates.select("batch_id", "value", "offset")
    suspects = repeated_candidates(updates, ["batch_id", "value"]).select("batch_id").distinct()
    rows = updates.join(suspects, "batch_id", "left_semi")
    per_value = rows.groupBy("batch_id", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    per_batch = per_value.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_lo").alias("first_offset"),
        F.max("_hi").alias("last_offset"),
    )
    return per_batch.where(F.col("messages") > F.col("distinct_values"))


def merge_increment(table: DayTable, increment: DataFrame) -> None:
    """Merge changelog rows (``start, end, center, log_count, offset``) into a keyed table of totals.

    Only the days that the increment touches are read and written again.
    """
    increment = increment.withColumn("day", F.to_date("start"))
    days = [row.day for row in increment.select("day").distinct().collect()]  # a list of dates
    touched = F.col("day").isin([day for day in days if day])
    if None in days:
        touched = touched | F.col("day").isNull()
    if days:
        merged = ops.merge_totals(table.read().where(touched), increment)
        table.replace(merged.withColumn("day", F.to_date("start")), touched)


def upsert_latest_totals(spark: SparkSession, folder: str, increments: int = 4) -> DataFrame:
    """Build a keyed totals table by merging the changelog in batch_id increments.

    The batch_id range is cut into ``increments`` consecutive slices, merged
    in ascending order; each merge makes a new version of the table. The
    last slice is merged a second time to show that a re-run is harmless.
    """
    log = changelog(spark, folder).select(
        "batch_id", "start", "end", "center", "log_count", F.col("seq").alias("offset")
    )
    table = DayTable(spark, fresh_dir(spark, "keyed_totals"), log.drop("batch_id").schema)
    first, last = log.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is not None:
        width = (last - first) // increments + 1
        for step in [*range(increments), increments - 1]:
            low = first + step * width
            merge_increment(table, log.where(F.col("batch_id").between(low, low + width - 1)).drop("batch_id"))
    return table.read().select(*ops.KEY, "log_count", "offset")


def reconcile_archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the archive's row count and the newest published total disagree.

    Both sides are reduced to one row per key, tagged, unioned and summed in
    one aggregation: an outer match in which null centers match each other.
    """
    t = tables(spark, folder)
    archive = t.log_archive.where(F.col("log_time_stamp").isNotNull()).select(
        F.col("log_time_stamp").cast("timestamp").alias("entry_time"),
        F.col("log_center").alias("center"),
    )
    archived = window_counts(archive).select(
        "start", "end", "center", F.col("log_count").alias("archived"), F.lit(0).cast("bigint").alias("published")
    )
    latest = ops.latest_totals(changelog(spark, folder)).select(
        "start", "end", "center", F.lit(0).cast("bigint").alias("archived"), F.col("log_count").alias("published")
    )
    both = archived.unionByName(latest).groupBy("start", "end", "center").agg(
        F.sum("archived").cast("bigint").alias("archived"),
        F.sum("published").cast("bigint").alias("published"),
    )
    return both.where(F.col("archived") != F.col("published")).withColumn(
        "diff", F.col("archived") - F.col("published")
    )


# DuckDB reference SQL for the jobs above.
DECODE_TOTALS_JSON_SQL = with_ctes(
    CHANGELOG_CTE, body='SELECT seq, "start", "end", center, log_count FROM log'
)

LATEST_TOTALS_SQL = with_ctes(
    CHANGELOG_CTE, body='SELECT "start", "end", center, log_count FROM latest'
)

FILTER_CENTERS_SQL = with_ctes(
    CHANGELOG_CTE,
    body='SELECT "start", "end", center, log_count FROM latest WHERE center IN (SELECT label FROM chart_series)',
)

WINDOW_AXIS_SQL = with_ctes(CHANGELOG_CTE, body='SELECT "end", min(seq) AS first_seq FROM log GROUP BY "end"')

ORDERED_AXIS_SQL = with_ctes(
    CHANGELOG_CTE,
    body="""SELECT CAST(row_number() OVER (ORDER BY min(seq), "end") - 1 AS INTEGER) AS position, "end"
FROM log GROUP BY "end" ORDER BY position""",
)

CENTER_SERIES_SQL = with_ctes(
    CHANGELOG_CTE,
    body="""SELECT a."end",
       max(l.log_count) FILTER (WHERE l.center = 'Tokyo') AS "Tokyo",
       max(l.log_count) FILTER (WHERE l.center = 'Beijing') AS "Beijing",
       max(l.log_count) FILTER (WHERE l.center = 'Istanbul') AS "Istanbul",
       max(l.log_count) FILTER (WHERE l.center = 'London') AS "London",
       max(l.log_count) FILTER (WHERE l.center = 'Moscow') AS "Moscow"
FROM (SELECT DISTINCT "end" FROM log) a
LEFT JOIN latest l ON l."end" = a."end" AND l.center IN (SELECT label FROM chart_series)
GROUP BY a."end"
""",
)

DASHBOARD_SERIES_SQL = with_ctes(
    CHANGELOG_CTE,
    body="""SELECT CAST(row_number() OVER (ORDER BY min(a.seq), a."end") - 1 AS INTEGER) AS position, a."end",
       max(l.log_count) FILTER (WHERE l.center = 'Tokyo') AS "Tokyo",
       max(l.log_count) FILTER (WHERE l.center = 'Beijing') AS "Beijing",
       max(l.log_count) FILTER (WHERE l.center = 'Istanbul') AS "Istanbul",
       max(l.log_count) FILTER (WHERE l.center = 'London') AS "London",
       max(l.log_count) FILTER (WHERE l.center = 'Moscow') AS "Moscow"
FROM (SELECT "end", min(seq) AS seq FROM log GROUP BY "end") a
LEFT JOIN latest l ON l."end" = a."end" AND l.center IN (SELECT label FROM chart_series)
GROUP BY a."end" ORDER BY position""",
)

CHANGELOG_UPDATE_STATS_SQL = with_ctes(
    CHANGELOG_CTE,
    body="""SELECT "start", "end", center, count(*) AS updates, count(*) - count(DISTINCT value) AS resends,
       min(seq) AS first_offset, max(seq) AS last_offset, arg_max(log_count, seq) AS final_count,
       bool_and(coalesce(log_count >= prev, true)) AS increasing
FROM (SELECT *, lag(log_count) OVER (PARTITION BY "start", "end", center ORDER BY seq) AS prev FROM log)
GROUP BY ALL""",
)

RETRIED_BATCHES_SQL = """SELECT batch_id, count(*) AS messages, count(DISTINCT value) AS distinct_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM total_updates GROUP BY batch_id HAVING count(*) > count(DISTINCT value)"""

UPSERT_LATEST_TOTALS_SQL = with_ctes(
    CHANGELOG_CTE, body='SELECT "start", "end", center, log_count, seq AS "offset" FROM latest'
)

RECONCILE_ARCHIVE_TOTALS_SQL = with_ctes(
    CHANGELOG_CTE,
    body="""SELECT "start", "end", center, sum(a) AS archived, sum(p) AS published, sum(a) - sum(p) AS diff
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTES, log_time_stamp) AS "start",
         time_bucket(INTERVAL 10 MINUTES, log_time_stamp) + INTERVAL 10 MINUTES AS "end",
         log_center AS center, 1 AS a, 0 AS p
  FROM log_archive WHERE log_time_stamp IS NOT NULL
  UNION ALL
  SELECT CAST("start" AS TIMESTAMP), CAST("end" AS TIMESTAMP), center, 0, log_count FROM latest)
GROUP BY ALL HAVING sum(a) <> sum(p)""",
)
