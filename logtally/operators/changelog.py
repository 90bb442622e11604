"""Folding the totals changelog into current totals and chart series.

The changelog carries cumulative counts; a later message for a window and
center supersedes earlier ones. Messages can be resent, so every fold here
keeps the newest message by sequence number and never sums updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.schemas import CHART_CENTERS

KEY = ("start", "end", "center")


def latest_totals(changelog: DataFrame, seq: str = "seq", keep_seq: bool = False) -> DataFrame:
    """The newest ``log_count`` per (start, end, center), by largest ``seq``.

    A null center is one key. Partial aggregation keeps one row per key and
    input partition before the exchange.
    """
    newest = F.max_by(F.struct(F.col("log_count"), F.col(seq)), F.col(seq))
    folded = changelog.groupBy(*KEY).agg(newest.alias("_n"))
    cols = [*KEY, F.col("_n.log_count").alias("log_count")]
    if keep_seq:
        cols.append(F.col(f"_n.{seq}").alias(seq))
    return folded.select(*cols)


def merge_totals(table: DataFrame, increment: DataFrame, seq: str = "offset") -> DataFrame:
    """Upsert an increment of changelog rows into a keyed totals table.

    Both inputs have ``start, end, center, log_count`` and ``seq``. A row
    replaces the stored one only when its ``seq`` is larger, so merging the
    same increment twice, or increments out of order, gives the same table.
    """
    cols = [*KEY, "log_count", seq]
    return latest_totals(
        table.select(*cols).unionByName(increment.select(*cols)), seq=seq, keep_seq=True
    )


def keep_centers(df: DataFrame, labels: DataFrame, center: str = "center") -> DataFrame:
    """Rows whose center equals one of ``labels.label`` exactly (case-sensitive).

    A semi join against the label table: tiny, so Spark broadcasts it.
    """
    names = labels.select(F.col("label").alias("_label")).distinct()
    return df.join(names, F.col(center) == F.col("_label"), "left_semi")


def window_axis(changelog: DataFrame, seq: str = "seq") -> DataFrame:
    """Each distinct window end with the smallest ``seq`` it appeared at."""
    return changelog.groupBy("end").agg(F.min(seq).alias("first_seq"))


def ordered_axis(axis: DataFrame) -> DataFrame:
    """Number window ends 0..n-1 by first arrival (ties by end), in that order.

    The axis has one row per 10-minute window of the covered time span
    (52,560 a year), so one ordered window over it is cheap.
    """
    w = Window.orderBy("first_seq", "end")
    return axis.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"), "end"
    ).orderBy("position")


def center_series(
    latest: DataFrame,
    axis: DataFrame,
    labels: DataFrame,
    centers: Sequence[str] = CHART_CENTERS,
) -> DataFrame:
    """One row per axis end, one ``log_count`` column per chart center.

    ``latest`` is :func:`latest_totals`; only rows whose center is a chart
    label count. An end seen only for other centers gives an all-null row.
    """
    charted = keep_centers(latest, labels)
    pivoted = charted.groupBy("end").agg(
        *[F.max(F.when(F.col("center") == c, F.col("log_count"))).alias(c) for c in centers]
    )
    return axis.select("end").join(pivoted, "end", "left").select("end", *centers)


def update_stats(changelog: DataFrame, seq: str = "seq") -> DataFrame:
    """Per key: updates, resends, first and last seq, final count, monotonicity.

    ``resends`` counts messages whose exact value already appeared for the
    key: updates minus distinct values. ``increasing`` compares each update
    with the previous one of its key in ``seq`` order.
    """
    w = Window.partitionBy(*KEY).orderBy(seq)
    stepped = changelog.withColumn(
        "_down", F.col("log_count") < F.lag("log_count").over(w)
    )
    per_value = stepped.groupBy(*KEY, "value").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(seq).alias("_first"),
        F.max(seq).alias("_last"),
        F.max_by("log_count", seq).alias("_count_at_last"),
        F.max(F.col("_down").cast("int")).alias("_down"),
    )
    return per_value.groupBy(*KEY).agg(
        F.sum("_copies").alias("updates"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resends"),
        F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"),
        F.max_by("_count_at_last", "_last").alias("final_count"),
        (F.coalesce(F.max("_down"), F.lit(0)) == 0).alias("increasing"),
    )
