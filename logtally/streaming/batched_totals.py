"""Streaming totals whose batches have borders in the data.

Which records are late depends on where batches end: the watermark moves from one
batch to the next. Spark ends a batch wherever new data ends. Here a batch is
what the data says it is, one minute of broker time or one ingested file, so a backfill
of a week gives the same totals as a job that kept up. One micro-batch of Spark may hold
thousands of these batches, or end in the middle of one. The number of Spark jobs does not
depend on it.

Before each batch the watermark is the largest event time of all earlier batches minus a
delay. A record whose window ended at or before it is late and not counted.

Each micro-batch ``N`` adds one folder to each of these tables, and replaces it when retried:

============= ====================================================================
``groups``    records per batch, window and center, late ones and undated ones too
``marks``     every batch's place, newest event time and watermark
``changelog`` after each batch, the changed windows with their cumulative counts
``open``      counts of the windows that can still change
``late``      the late messages themselves (only if asked for)
============= ====================================================================

It reads ``marks`` and ``open`` of micro-batch ``N - 1``; the query's checkpoint keeps the
position in the source. So a restart neither loses nor repeats a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtally.functions.times import window_end, window_start
from logtally.operators.changelog import KEY
from logtally.operators.records import decode_messages, with_event_time
from logtally.operators.sequence import chunked_prefix
from logtally.operators.totals import TOTALS_JSON_OPTIONS
from logtally.schemas import ERROR_LEVELS, WATERMARK_DELAY_SECONDS, WINDOW_SECONDS
from logtally.streaming.replay import counted, minute_of

OPEN_SCHEMA = "start timestamp, end timestamp, center string, log_count bigint"

# Places that one task orders; a backfill may hold any number of batches.
_CHUNK = 1 << 32


def _events(messages: DataFrame) -> DataFrame:
    keep = tuple(c for c in messages.columns if c != "value")
    events = with_event_time(decode_messages(messages, keep=(*keep, "value")))
    return events.select(
        "*", window_start(F.col("entry_time"), WINDOW_SECONDS).alias("start"),
        window_end(F.col("entry_time"), WINDOW_SECONDS).alias("end"),
    )


def _groups(events: DataFrame, guarded: bool, errors_only: bool) -> DataFrame:
    ahead = F.coalesce(F.col("entry_time") > F.col("published_at"), F.lit(False))
    newest = F.when(~ahead, F.col("entry_time")) if guarded else F.col("entry_time")
    found = F.count_if(F.col("logLevel").isin(*ERROR_LEVELS)) if errors_only else F.count("*")
    return events.groupBy("batch", *KEY).agg(
        found.alias("n"), F.count_if(ahead).alias("ahead"), F.max(newest).alias("newest"), F.min("place").alias("place")
    )


def _marks(groups: DataFrame, before: DataFrame | None, delay_seconds: int) -> DataFrame:
    """Watermark of every batch in ``groups``, and of the last one that ``before`` has marks of."""
    batches = groups.select("batch", "place", "newest")
    if before is not None:
        last = before.orderBy(F.col("place").desc()).limit(1)
        # The last batch may go on. What came before it counts as a batch of its own.
        earlier = last.select(F.lit(None).alias("batch"), F.col("place") - 1, F.col("before"))
        batches = batches.union(last.select("batch", "place", "newest")).union(earlier)
    batches = batches.groupBy("batch").agg(F.min("place").alias("place"), F.max("newest").alias("newest"))
    marked = chunked_prefix(
        batches, value="newest", out="before", order=["place"], chunk=[F.floor(F.col("place") / _CHUNK)],
        how="max", inclusive=False,
    )
    watermark = F.col("before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return marked.where(F.col("batch").isNotNull()).select("*", watermark.alias("watermark"))


def totals_step(
    messages: DataFrame, number: int, root: str, delay_seconds: int = WATERMARK_DELAY_SECONDS,
    guarded: bool = False, errors_only: bool = False, keep_late: bool = False,
) -> None:
    """Process micro-batch ``number`` of ``messages``; see :func:`start_batched_totals`."""
    spark = messages.sparkSession

    def save(df: DataFrame, table: str) -> DataFrame:
        path = f"{root}/{table}/batch_id={number}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def previous(table: str, schema: StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{table}/batch_id={number - 1}")

    events = _events(messages)
    groups = save(_groups(events, guarded, errors_only), "groups")
    schema = _marks(groups, None, delay_seconds).schema
    marks = save(_marks(groups, previous("marks", schema) if number else None, delay_seconds), "marks")

    known = groups.join(marks.select("batch", F.col("place").alias("at"), "watermark"), "batch")
    kept = known.where(F.col("end").isNotNull() & counted(F.col("end"), F.col("watermark")) & (F.col("n") > 0))
    so_far = Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_before = previous("open", OPEN_SCHEMA) if number else spark.createDataFrame([], OPEN_SCHEMA)
    # Counts from before come first, as a batch of their own.
    steps = kept.select("batch", "at", *KEY, "n").unionByName(
        open_before.withColumnRenamed("log_count", "n"), allowMissingColumns=True
    )
    changes = steps.withColumn("log_count", F.sum("n").over(so_far)).where(F.col("at").isNotNull())
    changes = save(changes.select(
        "batch", F.col("at").alias("place"), *KEY, "log_count",
        F.to_json(F.struct(*KEY, "log_count"), TOTALS_JSON_OPTIONS).alias("value"),
    ), "changelog")

    newest = open_before.unionByName(changes.select(*KEY, "log_count")).groupBy(*KEY).agg(
        F.max("log_count").alias("log_count")
    )
    # The last batch may go on in the next micro-batch, so its own event times do not close windows yet.
    horizon = marks.select(F.max("watermark")).scalar()
    save(newest.where(counted(F.col("end"), horizon)), "open")
    if keep_late:
        late = events.join(marks.select("batch", "watermark"), "batch").where(
            F.col("end").isNotNull() & ~counted(F.col("end"), F.col("watermark"))
        )
        save(late.select(*messages.columns, "watermark"), "late")


def start_batched_totals(
    messages: DataFrame, root: str, trigger: dict | None = None, delay_seconds: int = WATERMARK_DELAY_SECONDS,
    guarded: bool = False, errors_only: bool = False, keep_late: bool = False,
) -> StreamingQuery:
    """Count the stream ``messages`` per window and center; all tables and the checkpoint lie below ``root``.

    ``messages`` has ``value`` and ``published_at``, and says where batches end: ``batch`` names a
    message's batch, and ``place`` is a number that grows from batch to batch. Batches must come in
    this order; other columns are kept for the late messages.

    ``guarded`` leaves records from the future out of the watermark: a record whose event
    time is after its own ``published_at`` comes from a clock that runs ahead, and would close
    windows for everyone else. ``errors_only`` counts only ERROR and FATAL records, under the
    watermark of all. ``keep_late`` saves the late messages.
    """
    def step(batch: DataFrame, number: int) -> None:
        totals_step(batch, number, root, delay_seconds, guarded, errors_only, keep_late)

    return (
        messages.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def by_minute(messages: DataFrame) -> DataFrame:
    """Messages of a topic with one batch for each minute of ``published_at``."""
    minute = minute_of(F.col("published_at"))
    return messages.select("published_at", "value", minute.alias("batch"), F.unix_micros(minute).alias("place"))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every group of records that the totals saw: ``batch, place, watermark, start, end, center, n, ahead, late``.

    ``late`` is null for records without an event time.
    """
    marks = spark.read.parquet(f"{root}/marks").select("batch_id", "batch", "watermark", F.col("place").alias("first"))
    groups = spark.read.parquet(f"{root}/groups").join(marks, ["batch_id", "batch"])
    late = F.when(F.col("end").isNotNull(), ~counted(F.col("end"), F.col("watermark")))
    return groups.select("batch", F.col("first").alias("place"), "watermark", *KEY, "n", "ahead", late.alias("late"))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals that the published changes add up to."""
    changes = spark.read.parquet(f"{root}/changelog")
    return changes.groupBy(*KEY).agg(F.max("log_count").alias("log_count"))
