"""Log lines to records, records to JSON messages and archive rows.

Every transform here is a projection or filter over built-in expressions, so
it keeps the input's partitioning, adds no shuffle, and runs the same in a
batch backfill and in a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.json import (
    is_json,
    lenient_field,
    lenient_parts,
    record_fault,
    reject_reason,
    strict_record,
)
from logtally.functions.text import format_line
from logtally.functions.times import archive_time, event_time
from logtally.functions.tokens import tokens
from logtally.schemas import ARCHIVE_COLUMNS, RECORD_FIELDS

# A published log file sits directly in logs/ and its name starts with
# neither '_' nor '.'; files in logs/inner/ are still being written.
PUBLISHED_PATH = r"^logs/[^/_.][^/]*$"

MIN_TOKENS = 5


def is_published(path: Column) -> Column:
    """True for the path of a complete, visible log file."""
    return path.rlike(PUBLISHED_PATH)


def published_files(files: DataFrame) -> DataFrame:
    """Rows of a directory listing that are published log files."""
    return files.where(is_published(F.col("path")))


def published_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of published files only.

    A left-semi join on ``file_id``: the listing has one row per file, so
    Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    keys = published_files(files).select("file_id")
    return lines.join(keys, "file_id", "left_semi")


def with_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``tokens`` (array of whitespace tokens) and ``token_count``."""
    return lines.withColumn("tokens", tokens(F.col(value))).withColumn(
        "token_count", F.size("tokens")
    )


def _record_columns(full_content: bool) -> list[Column]:
    t = F.col("tokens")
    content = (
        F.array_join(F.slice(t, MIN_TOKENS, F.greatest(F.size(t) - MIN_TOKENS + 1, F.lit(1))), " ")
        if full_content
        else F.get(t, 4)
    )
    return [
        F.concat(F.get(t, 0), F.lit(" "), F.get(t, 1)).alias("time"),
        F.get(t, 2).alias("logLevel"),
        F.get(t, 3).alias("center"),
        content.alias("content"),
    ]


def parse_lines(
    lines: DataFrame,
    keep: tuple[str, ...] = ("file_id", "line_no"),
    value: str = "value",
    on_error: str = "drop",
    full_content: bool = False,
) -> DataFrame:
    """Split lines into records: ``time, logLevel, center, content``.

    ``time`` is tokens 1 and 2 joined by a space; level, center and content
    are tokens 3, 4 and 5. Later tokens are discarded unless
    ``full_content`` is set, which joins them into the content with single
    spaces. The time text is not checked here.

    ``on_error`` decides what happens to a line with fewer than five tokens:
    ``"drop"`` leaves it out (see :func:`parse_rejects`), ``"fail"`` stops
    the query, and ``"tag"`` keeps every line with ``raw`` and ``error``
    columns and null fields for the rejects.
    """
    t = with_tokens(lines, value)
    ok = F.col("token_count") >= MIN_TOKENS
    cols = [F.col(c) for c in keep]
    if on_error == "drop":
        return t.where(ok).select(*cols, *_record_columns(full_content))
    if on_error == "fail":
        stop = F.raise_error(F.concat(F.lit("log line has fewer than five tokens: "), F.col(value)))
        fields = _record_columns(full_content)
        # The check rides on an output column so that it cannot be pruned.
        first = F.when(ok, fields[0]).otherwise(stop.cast("string")).alias("time")
        return t.select(*cols, first, *fields[1:])
    if on_error == "tag":
        return t.select(
            *cols,
            *[F.when(ok, c).alias(name) for c, name in zip(_record_columns(full_content), RECORD_FIELDS)],
            F.col(value).alias("raw"),
            F.when(~ok, F.lit("too_few_tokens")).alias("error"),
        )
    raise ValueError(f"on_error must be drop, fail or tag, not {on_error!r}")


def parse_rejects(
    lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no"), value: str = "value"
) -> DataFrame:
    """Lines that cannot become a record: ``raw`` line and ``token_count`` (0-4)."""
    t = with_tokens(lines, value)
    return t.where(F.col("token_count") < MIN_TOKENS).select(
        *[F.col(c) for c in keep],
        F.col(value).alias("raw"),
        F.col("token_count").cast("int").alias("token_count"),
    )


def encode_records(records: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """One compact JSON object per record, members in record order."""
    body = F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]))
    return records.select(*[F.col(c) for c in keep], body.alias("value"))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that later steps read and never compute again.

    Spark copies an expression into every filter above it, which repeats expensive ones
    many times. It does not look behind ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Lenient decode of ``value`` into the four record fields."""
    names = list(dict.fromkeys([*keep, "value"]))
    parsed = computed_once(messages.select(*names), _parts=lenient_parts(F.col("value")))
    return parsed.select(*keep, *[lenient_field(F.col("_parts"), name).alias(name) for name in RECORD_FIELDS])


def _with_variant(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_whole``, true for one JSON value, and ``_variant``, that value; null if a member name is repeated."""
    whole = computed_once(messages, _whole=is_json(F.col(value)))
    return computed_once(whole, _variant=F.when(F.col("_whole"), F.try_parse_json(F.col(value))))


def validate_messages(messages: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Strict decode: ``valid`` plus the four fields when valid."""
    parsed = _with_variant(messages.select(*dict.fromkeys([*keep, "value"])))
    checked = computed_once(parsed, _record=strict_record(F.col("_variant")))
    return checked.select(*keep, "_record.valid", *[F.col(f"_record.{name}").alias(name) for name in RECORD_FIELDS])


def with_event_time(records: DataFrame, time: str = "time") -> DataFrame:
    """Add ``entry_time``: the UTC instant of the time text, or null."""
    return records.withColumn("entry_time", event_time(F.col(time)))


def archive_columns(records: DataFrame) -> list[Column]:
    """The four archive columns of a record, typed."""
    return [
        archive_time(F.col("time")).alias("log_time_stamp"),
        F.col("logLevel").alias("log_level"),
        F.col("center").alias("log_center"),
        F.col("content").alias("log_content"),
    ]


def archive_ok(records: DataFrame) -> Column:
    """True when a record passes the archive's time and length checks."""
    return record_fault(F.col("time"), F.col("logLevel"), F.col("center")).isNull()


def to_archive_rows(
    records: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no"), on_error: str = "tag"
) -> DataFrame:
    """Typed archive rows for records.

    With ``on_error="tag"`` every record gives a row with ``ok`` and, when
    ok, the four archive columns (null otherwise). ``"drop"`` keeps only the
    rows that pass; ``"fail"`` stops the query at the first bad record.
    """
    ok = archive_ok(records)
    cols = [F.col(c) for c in keep]
    if on_error == "tag":
        return records.select(
            *cols,
            ok.alias("ok"),
            *[F.when(ok, c).alias(name) for c, name in zip(archive_columns(records), ARCHIVE_COLUMNS)],
        )
    if on_error == "drop":
        return records.where(ok).select(*cols, *archive_columns(records))
    if on_error == "fail":
        checked = records.where(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("record cannot be archived: "), F.to_json(F.struct(*RECORD_FIELDS))))
            )
        )
        return checked.select(*cols, *archive_columns(checked))
    raise ValueError(f"on_error must be tag, drop or fail, not {on_error!r}")


def format_archive_lines(archive: DataFrame) -> DataFrame:
    """Archive rows with all four columns set, rendered as aligned text lines."""
    complete = archive.where(
        F.col("log_time_stamp").isNotNull()
        & F.col("log_level").isNotNull()
        & F.col("log_center").isNotNull()
        & F.col("log_content").isNotNull()
    )
    return complete.select(
        format_line(
            F.col("log_time_stamp"), F.col("log_level"), F.col("log_center"), F.col("log_content")
        ).alias("value")
    )


def with_reject_reason(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_record``, the message's strict record, and ``reason``, its first failed archive check."""
    parsed = computed_once(_with_variant(messages, value), _record=strict_record(F.col("_variant")))
    # A valid record has all its members, so only other messages are parsed again for their names.
    named = F.col("_whole") & ~F.col("_record.valid")
    keyed = computed_once(parsed, _keys=F.when(named, F.json_object_keys(F.col(value))))
    reason = reject_reason(F.col(value), F.col("_record"), F.col("_keys"), F.col("_variant"))
    return computed_once(keyed, reason=reason)


def check_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message's first failed archive check and, when it passes, its typed row.

    Columns: offset, any ``keep`` columns, value, reason (null when valid)
    and the four archive columns (null unless valid). The checks and the field
    values share one decoded record.
    """
    extra = [c for c in keep if c not in ("offset", "value")]
    checked = with_reject_reason(messages.select("offset", *extra, "value"))
    ok = F.col("reason").isNull()
    return checked.select(
        "offset",
        *extra,
        "value",
        "reason",
        F.when(ok, archive_time(F.col("_record.time"))).alias("log_time_stamp"),
        F.when(ok, F.col("_record.logLevel")).alias("log_level"),
        F.when(ok, F.col("_record.center")).alias("log_center"),
        F.when(ok, F.col("_record.content")).alias("log_content"),
    )
