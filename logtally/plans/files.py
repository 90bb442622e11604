"""Jobs over the log directory: its listing (log_files) and lines (log_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.json import record_fault
from logtally.functions.times import event_time, window_end, window_start
from logtally.operators.records import (
    archive_columns,
    computed_once,
    encode_records,
    is_published,
    parse_lines,
    parse_rejects,
    published_lines,
    to_archive_rows,
    with_tokens,
)
from logtally.operators.sequence import DEFAULT_BLOCK, chunked_prefix, previous_row
from logtally.operators.totals import window_counts
from logtally.plans.inputs import file_lines, file_records, published, tables
from logtally.plans.reference_sql import PUBLISHED_LINES_CTE, with_ctes
from logtally.schemas import WINDOW_SECONDS
from logtally.session import fresh_dir, materialize
from logtally.sources.archive import append_parquet
from logtally.sources.sinks import write_rejects
from logtally.sources.tables import stream_table
from logtally.sources.topics import write_folder_topic
from logtally.streaming import jobs
from logtally.streaming.replay import counted, file_marks, group_batches, sum_counted


def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Published lines as a stream that reads each of the table's files once per checkpoint."""
    return published_lines(tables(spark, folder).log_files, stream_table(spark, folder, "log_lines"))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every line of every published file, unchanged, under a checkpoint that remembers what was read."""
    root = fresh_dir(spark, "log_lines")
    lines = _line_stream(spark, folder).select("file_id", "line_no", "value")
    jobs.await_all({"lines": write_folder_topic(lines, f"{root}/lines", f"{root}/checkpoint")})
    return spark.read.parquet(f"{root}/lines")


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published lines with five or more tokens, split into record fields."""
    return parse_lines(file_lines(tables(spark, folder)))


def line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with fewer than five tokens: the raw line and its token count."""
    return parse_rejects(file_lines(tables(spark, folder)))


def quarantine_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unparseable lines to a rejects table and return it."""
    target = fresh_dir(spark, "line_rejects")
    write_rejects(line_rejects(spark, folder), target)
    return spark.read.parquet(target)


def encode_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """One compact JSON message per parsed record."""
    return encode_records(parse_lines(file_lines(tables(spark, folder))))


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest over the published lines: records to a topic folder, short lines to a rejects table.

    Both are checkpointed, so a restart sends nothing twice. Returns the
    messages written to the topic.
    """
    root = fresh_dir(spark, "ingest")
    jobs.await_all(jobs.start_ingest(
        spark, folder, f"{root}/records", f"{root}/rejects", f"{root}/checkpoint",
        lines=_line_stream(spark, folder), keep=("file_id", "line_no"),
    ))
    return spark.read.parquet(f"{root}/records")


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records with the archive's verdict and typed columns."""
    return to_archive_rows(parse_lines(file_lines(tables(spark, folder))))


def backfill_archive_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive straight from the files; rejected lines go to a side table.

    Rows are appended to the archive by day, with the file and line they come from. A reject
    keeps its line and the first check it failed: ``too_few_tokens``, ``bad_time`` or ``too_long``.
    Each line is split once.
    """
    lines = file_lines(tables(spark, folder))
    tagged = parse_lines(lines, on_error="tag")
    reason = F.coalesce("error", record_fault(F.col("time"), F.col("logLevel"), F.col("center")))
    checked = computed_once(tagged, reason=reason)
    root = fresh_dir(spark, "archive")
    rejects = checked.where(F.col("reason").isNotNull()).select("file_id", "line_no", F.col("raw").alias("value"), "reason")
    write_rejects(rejects, f"{root}/rejects")
    rows = checked.where(F.col("reason").isNull()).select("file_id", "line_no", *archive_columns(checked))
    append_parquet(rows, f"{root}/rows", keep=("file_id", "line_no"))
    return spark.read.parquet(f"{root}/rows").drop("day")


def backfill_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recount all published records per center and 10-minute window; no lateness rule."""
    return window_counts(file_records(tables(spark, folder)))


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per published file: lines, rejects, bad times, event-time range, repeated lines.

    One aggregation over the tokenized lines gives every count but the
    repeats; those compare each line with line ``line_no - 1`` through the
    block-wise previous-row lookup, so a huge file is spread over many tasks.
    Lines are compared by a 64-bit hash, so no text is shuffled.
    """
    t = tables(spark, folder)
    lines = file_lines(t)
    tokenized = with_tokens(lines)
    is_record = F.col("token_count") >= 5
    time = F.when(is_record, F.concat(F.get("tokens", 0), F.lit(" "), F.get("tokens", 1)))
    timed = tokenized.select("file_id", is_record.alias("_record"), event_time(time).alias("entry_time"))
    per_file = timed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("_record"), F.lit(1))).alias("rejects"),
        F.count(F.when(F.col("_record") & F.col("entry_time").isNull(), F.lit(1))).alias("bad_times"),
        F.min("entry_time").alias("min_time"),
        F.max("entry_time").alias("max_time"),
    )
    hashed = lines.select("file_id", "line_no", F.xxhash64("value").alias("hash"))
    paired = previous_row(hashed, ["file_id"], "line_no", ["hash"])
    repeats = paired.where(F.col("hash") == F.col("prev_hash")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("repeats")
    )
    files = published(t).select("file_id", "path")
    out = files.join(per_file, "file_id", "left").join(repeats, "file_id", "left")
    return out.select(
        "file_id",
        "path",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("rejects", F.lit(0)).alias("rejects"),
        F.coalesce("bad_times", F.lit(0)).alias("bad_times"),
        "min_time",
        "max_time",
        F.coalesce("repeats", F.lit(0)).alias("repeats"),
    )


def out_of_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records more than a minute older than the newest earlier line of their file."""
    records = file_records(tables(spark, folder)).where(F.col("entry_time").isNotNull())
    prior = chunked_prefix(
        records.select("file_id", "line_no", "entry_time"),
        value="entry_time",
        out="newest_before",
        order=["line_no"],
        chunk=[F.floor(F.col("line_no") / DEFAULT_BLOCK)],
        partition=["file_id"],
        how="max",
        inclusive=False,
    )
    behind = F.unix_millis("newest_before") - F.unix_millis("entry_time")
    return prior.where(behind > 60_000).select(
        "file_id", "line_no", "entry_time", behind.alias("behind_ms")
    )


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Published files that arrived over ten minutes after their newest valid line."""
    t = tables(spark, folder)
    newest = (
        file_records(t).groupBy("file_id").agg(F.max("entry_time").alias("max_time"))
    )
    files = published(t).select("file_id", "host", "modified_at")
    joined = files.join(newest, "file_id").where(F.col("max_time").isNotNull())
    delay_us = F.unix_micros("modified_at") - F.unix_micros("max_time")
    return joined.where(delay_us > 600_000_000).select(
        "file_id",
        "host",
        "max_time",
        "modified_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_s"),
    )


def host_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per writing host: files, published and unpublished, lines and bytes published."""
    t = tables(spark, folder)
    files = t.log_files.withColumn("_pub", is_published(F.col("path")))
    line_counts = t.log_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = files.join(line_counts, "file_id", "left")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_pub"), F.lit(1))).alias("published_files"),
        F.count(F.when(~F.col("_pub"), F.lit(1))).alias("unpublished_files"),
        F.coalesce(F.sum(F.when(F.col("_pub"), F.col("_lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_pub"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def truncated_content_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per center: lines whose message lost words to first-word parsing, and how many."""
    lines = with_tokens(file_lines(tables(spark, folder)))
    long = lines.where(F.col("token_count") >= 6)
    return long.groupBy(F.get("tokens", 3).alias("center")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("token_count") - 5).cast("bigint").alias("dropped_tokens"),
    )


def _file_groups(spark: SparkSession, folder: str):
    t = tables(spark, folder)
    records = file_records(t)
    groups = materialize(group_batches(records, ["file_id"]))
    per_file = groups.groupBy("file_id").agg(F.max("batch_max").alias("batch_max"))
    files = published(t).select("file_id", "modified_at", "path")
    marks = file_marks(files.join(per_file, "file_id", "left"))
    return t, records, groups, marks


def file_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals the file-fed stream ends with, one file per micro-batch in arrival order."""
    _, _, groups, marks = _file_groups(spark, folder)
    joined = groups.join(marks, "file_id", "left")
    return sum_counted(joined.withColumn("counted", counted(F.col("end"), F.col("watermark"))))


def file_stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Records the file-fed stream drops: their window closed before their file came."""
    _, records, _, marks = _file_groups(spark, folder)
    timed = records.where(F.col("entry_time").isNotNull()).select(
        "*",
        window_start(F.col("entry_time"), WINDOW_SECONDS).alias("_start"),
        window_end(F.col("entry_time"), WINDOW_SECONDS).alias("_end"),
    )
    joined = timed.join(marks, "file_id", "left")
    dropped = joined.where(~counted(F.col("_end"), F.col("watermark")))
    return dropped.select(
        "file_id", "line_no", "entry_time", "center", F.col("_start").alias("start"), "watermark"
    )


# DuckDB reference SQL for the jobs above.
READ_LOG_LINES_SQL = with_ctes(PUBLISHED_LINES_CTE, body="SELECT file_id, line_no, value FROM lines")

PARSE_LOG_LINES_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT file_id, line_no, "time", "logLevel", center, content FROM records""",
)

LINE_PARSE_REJECTS_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="SELECT file_id, line_no, value AS raw, CAST(len(tok) AS INTEGER) AS token_count FROM lines WHERE len(tok) < 5",
)

BACKFILL_ARCHIVE_FROM_FILES_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body=r"""SELECT file_id, line_no, entry_time AS log_time_stamp, "logLevel" AS log_level, center AS log_center,
       content AS log_content
FROM records
WHERE entry_time IS NOT NULL AND regexp_full_match("time", '.*\.\d{3}')
      AND length("logLevel") <= 50 AND length(center) <= 50""",
)

BACKFILL_WINDOW_TOTALS_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT time_bucket(INTERVAL 10 MINUTES, entry_time) AS "start",
       time_bucket(INTERVAL 10 MINUTES, entry_time) + INTERVAL 10 MINUTES AS "end",
       center, count(*) AS log_count
FROM records WHERE entry_time IS NOT NULL GROUP BY ALL""",
)

TRUNCATED_CONTENT_LINES_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT tok[4] AS center, count(*) AS lines, sum(len(tok) - 5) AS dropped_tokens
FROM lines WHERE len(tok) >= 6 GROUP BY 1""",
)

HOST_FILE_STATS_SQL = """WITH f AS (
  SELECT *, regexp_full_match(path, 'logs/[^/_.][^/]*') AS pub,
         (SELECT count(*) FROM log_lines l WHERE l.file_id = log_files.file_id) AS n
  FROM log_files)
SELECT host, count(*) AS files, count(*) FILTER (WHERE pub) AS published_files,
       count(*) FILTER (WHERE NOT pub) AS unpublished_files,
       coalesce(sum(n) FILTER (WHERE pub), 0) AS lines,
       coalesce(sum(size_bytes) FILTER (WHERE pub), 0) AS bytes
FROM f GROUP BY host"""

FILE_AUDIT_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT p.file_id, p.path,
       (SELECT count(*) FROM lines l WHERE l.file_id = p.file_id) AS lines,
       (SELECT count(*) FROM lines l WHERE l.file_id = p.file_id AND len(l.tok) < 5) AS rejects,
       (SELECT count(*) FROM records r WHERE r.file_id = p.file_id AND r.entry_time IS NULL) AS bad_times,
       (SELECT min(entry_time) FROM records r WHERE r.file_id = p.file_id) AS min_time,
       (SELECT max(entry_time) FROM records r WHERE r.file_id = p.file_id) AS max_time,
       (SELECT count(*) FROM lines a JOIN lines b ON a.file_id = b.file_id AND a.line_no = b.line_no + 1
        WHERE a.file_id = p.file_id AND a.value = b.value) AS repeats
FROM pub p""",
)

OUT_OF_ORDER_LINES_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT file_id, line_no, entry_time, behind_ms FROM (
  SELECT file_id, line_no, entry_time,
         epoch_ms(max(entry_time) OVER (PARTITION BY file_id ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_ms(entry_time) AS behind_ms
  FROM records WHERE entry_time IS NOT NULL) WHERE behind_ms > 60000""",
)

LATE_FILE_ARRIVALS_SQL = with_ctes(
    PUBLISHED_LINES_CTE,
    body="""SELECT p.file_id, p.host, m.max_time, p.modified_at,
       CAST(floor((epoch_us(p.modified_at) - epoch_us(m.max_time)) / 1000000) AS BIGINT) AS delay_s
FROM pub p JOIN (SELECT file_id, max(entry_time) AS max_time FROM records GROUP BY file_id) m USING (file_id)
WHERE m.max_time IS NOT NULL AND epoch_us(p.modified_at) - epoch_us(m.max_time) > 600000000""",
)
