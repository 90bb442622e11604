"""Parsing of log time text.

Both parsers read the text as UTC wall-clock time (the session zone is pinned
to UTC by the jobs) and never raise: text that is not a valid calendar time
gives null, so one bad line cannot stop a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.schemas import LINE_TIME_FORMAT

# yyyy-MM-dd HH:mm:ss followed by '.' and 1-3 (event time) or exactly 3
# (archive) fraction digits, ASCII digits only.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}$"
ARCHIVE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def _parse(text: Column, shape: str) -> Column:
    # The shape test keeps the accepted text exact; the parser then rejects
    # impossible dates (30 February) and hours (24).
    parsed = F.try_to_timestamp(text, F.lit(LINE_TIME_FORMAT))
    return F.when(text.rlike(shape), parsed)


def event_time(text: Column) -> Column:
    """Event time of a record: a UTC ``timestamp`` or null.

    Accepts one to three fraction digits, as the streaming totals do.
    """
    return _parse(text, EVENT_TIME_SHAPE)


def archive_time(text: Column) -> Column:
    """Archive time: ``timestamp_ntz`` wall-clock time, or null.

    Stricter than :func:`event_time`: exactly three fraction digits.
    """
    return _parse(text, ARCHIVE_TIME_SHAPE).cast("timestamp_ntz")


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    Plain arithmetic, null for a null time. Unlike ``window()``, it does not
    filter out rows whose time is null, so it can sit next to counts of all
    rows.
    """
    size = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, size) + size)


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    size = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, size))
