"""Event-time window counts and the totals changelog encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.times import window_start
from logtally.schemas import ERROR_LEVELS, WINDOW

# Window bounds in changelog messages: ISO-8601 UTC with milliseconds.
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
TOTALS_JSON_OPTIONS = {"timestampFormat": ISO_UTC, "timeZone": "UTC"}
TOTAL_TEXTS = "start string, end string, center string, log_count bigint"
# Any ISO-8601 instant: seconds and their fraction are optional, the zone is not.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _seconds(duration: str) -> int:
    """Length of a duration such as ``"10 minutes"`` or ``"1 hour"``, in seconds."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def window_counts(
    events: DataFrame,
    duration: str = WINDOW,
    keys: Sequence[str] = ("center",),
    time: str = "entry_time",
    name: str = "log_count",
) -> DataFrame:
    """Count rows per tumbling event-time window and ``keys``.

    Windows are half-open ``[start, end)`` and aligned to the Unix epoch.
    Rows with a null time are skipped; a null key is its own group. The
    plan is a partial count on each input partition, one exchange on the
    group key, and a final count, so a hot center costs one partial row per
    input partition and window.
    """
    seconds = _seconds(duration)
    start = window_start(F.col(time), seconds)
    timed = events.where(F.col(time).isNotNull())
    counted = timed.groupBy(start.alias("start"), *keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(
        "start", (F.col("start") + F.make_dt_interval(secs=F.lit(seconds))).alias("end"), *keys, name
    )


def error_counts(
    events: DataFrame,
    duration: str = WINDOW,
    keys: Sequence[str] = ("center",),
    time: str = "entry_time",
    level: str = "logLevel",
) -> DataFrame:
    """Per window and keys: ``total`` rows, ``errors`` (ERROR or FATAL), and the share."""
    seconds = _seconds(duration)
    start = window_start(F.col(time), seconds)
    timed = events.where(F.col(time).isNotNull())
    counted = timed.groupBy(start.alias("start"), *keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col(level).isin(*ERROR_LEVELS), F.lit(1))).alias("errors"),
    )
    return counted.select(
        "start",
        (F.col("start") + F.make_dt_interval(secs=F.lit(seconds))).alias("end"),
        *keys,
        "total",
        "errors",
        (F.col("errors") / F.col("total")).alias("error_rate"),
    )


def encode_totals(totals: DataFrame) -> DataFrame:
    """Flat JSON per total: start, end, center, log_count; a null center is omitted."""
    body = F.to_json(F.struct("start", "end", "center", "log_count"), TOTALS_JSON_OPTIONS)
    return totals.select(body.alias("value"))


def decode_totals(messages: DataFrame, keep: Sequence[str] = ("offset",)) -> DataFrame:
    """Decode changelog ``value`` into ``start, end, center, log_count``.

    ``start`` and ``end`` may be any ISO-8601 instant, whatever its zone offset.
    """
    parsed = messages.select(*keep, F.from_json("value", TOTAL_TEXTS).alias("_t")).select(*keep, "_t.*")

    def instant(name: str) -> Column:
        with_seconds = F.regexp_replace(name, r"(T\d{2}:\d{2})([Z+-])", "$1:00$2")
        return F.when(F.col(name).rlike(INSTANT), with_seconds.try_cast("timestamp")).alias(name)

    return parsed.select(*keep, instant("start"), instant("end"), "center", "log_count")
