"""Exact batch evaluation of what the streaming totals emit.

The totals stream counts records per window and center under an event-time
watermark: before each micro-batch, the watermark is the largest event time
of all earlier batches minus the delay, and a record whose window has ended
at or before it is dropped. Which records are dropped therefore depends on
where the batch boundaries fall.

Given the boundaries (one batch per minute of broker time for a topic, one
batch per file for a log directory), the same outcome is computed here as
one batch plan over the whole input:

1. Count records per (batch, window, center) and take each group's largest
   event time: one pass over the input with map-side partial aggregation.
2. Reduce to one row per batch and take the running maximum over earlier
   batches. There is one row per batch (at most 1,440 a day for minute
   batches), and the running maximum is chunked by day, so no task sees
   more than one day of batches.
3. Join the per-batch watermark back (a small table, broadcast when its
   measured size allows) and keep the groups whose window ends after it.

This is how backfills, audits and reconciliation reproduce the stream's
result without re-running thousands of micro-batches, and it is the
reference the streaming jobs are tested against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.sequence import chunked_prefix
from logtally.session import materialize
from logtally.functions.times import window_start
from logtally.schemas import ERROR_LEVELS, WATERMARK_DELAY_SECONDS, WINDOW_SECONDS


def minute_of(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts`` (epoch-aligned, zone-independent)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60)


def day_of(ts: Column) -> Column:
    """Whole days since the epoch: a chunk key that never decreases with ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def batch_watermarks(
    per_batch: DataFrame,
    batch: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """``batch`` columns plus ``watermark`` in force before each batch.

    ``per_batch`` has one row per batch with ``batch_max``, its largest
    event time (null when it has none). The watermark is the largest
    ``batch_max`` of batches earlier in ``order``, minus the delay; null
    before any event time was seen.
    """
    prior = chunked_prefix(
        per_batch, value="batch_max", out="_prior", order=order, chunk=chunk,
        how="max", inclusive=False,
    )
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return prior.select(*batch, (F.col("_prior") - delay).alias("watermark"))


def counted(end: Column, watermark: Column) -> Column:
    """True when a record of a window ending at ``end`` is still counted."""
    return watermark.isNull() | (end > watermark)


def group_batches(
    events: DataFrame,
    batch: Sequence[str],
    keys: Sequence[str] = ("center",),
    seconds: int = WINDOW_SECONDS,
    time: str = "entry_time",
    level: str | None = None,
) -> DataFrame:
    """Step 1: per (batch, window, keys): ``n`` records and ``batch_max``.

    With ``level`` set, also ``errors``: records whose level is ERROR or FATAL.
    Records without a time are not counted.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.max(time).alias("batch_max")]
    if level is not None:
        aggs.append(F.count(F.when(F.col(level).isin(*ERROR_LEVELS), F.lit(1))).alias("errors"))
    start = window_start(F.col(time), seconds)
    timed = events.where(F.col(time).isNotNull())
    grouped = timed.groupBy(*batch, start.alias("start"), *keys).agg(*aggs)
    return grouped.select(
        *batch, "start", (F.col("start") + F.make_dt_interval(secs=F.lit(seconds))).alias("end"), *keys,
        *[a for a in ("n", "batch_max", "errors") if a in grouped.columns],
    )


def topic_groups(
    events: DataFrame,
    keys: Sequence[str] = ("center",),
    level: str | None = None,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Groups of a topic replay, one batch per broker minute, with ``counted``.

    ``events`` has ``batch`` (see :func:`minute_of`) and ``entry_time``.
    """
    groups = materialize(group_batches(events, ["batch"], keys, level=level))
    per_batch = groups.groupBy("batch").agg(F.max("batch_max").alias("batch_max"))
    marks = batch_watermarks(per_batch, ["batch"], ["batch"], [day_of(F.col("batch"))], delay_seconds)
    joined = groups.join(marks, "batch", "left")
    return joined.withColumn("counted", counted(F.col("end"), F.col("watermark")))


def topic_marks(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``batch, watermark`` for every non-empty minute batch of a topic."""
    per_batch = events.groupBy("batch").agg(F.max("entry_time").alias("batch_max"))
    return batch_watermarks(per_batch, ["batch"], ["batch"], [day_of(F.col("batch"))], delay_seconds)


def file_marks(
    file_max: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """``file_id, watermark`` for files fed one per batch in (modified_at, path) order.

    ``file_max`` has ``file_id, modified_at, path, batch_max`` for every
    published file (``batch_max`` null when a file has no valid time).
    """
    return batch_watermarks(
        file_max,
        ["file_id"],
        ["modified_at", "path", "file_id"],
        [minute_of(F.col("modified_at"))],
        delay_seconds,
    )


def sum_counted(groups: DataFrame, keys: Sequence[str] = ("center",), value: str = "n",
                name: str = "log_count") -> DataFrame:
    """Final totals: per (start, end, keys) the sum of counted ``value``."""
    final = (
        groups.where("counted")
        .groupBy("start", "end", *keys)
        .agg(F.sum(value).cast("bigint").alias(name))
    )
    return final.where(F.col(name) > 0)
