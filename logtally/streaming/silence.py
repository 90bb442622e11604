"""Alerts for centers that stop sending, raised while they are still silent.

Time is the topic's own, ``published_at``. A center is silent once more than ten minutes have
passed since its last message. Each micro-batch raises alerts for the silences that began
to count in it, and notes which centers are back.

A center's messages are reduced to its first and last one of each minute before they are
shuffled, since there is no silence within a minute. The state is one row for each center:
its last message, and whether an alert was raised since. Micro-batch ``N`` reads the state of
``N - 1`` and replaces its own folders when retried, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.records import decode_messages
from logtally.streaming.replay import minute_of

QUIET_SECONDS = 600
# The row without a center holds the newest time of the whole topic.
_STATE = "center string, last_seen timestamp, alerted boolean"


def silence_step(messages: DataFrame, number: int, root: str, quiet_seconds: int = QUIET_SECONDS) -> None:
    """Process micro-batch ``number`` of ``messages`` (``published_at, value``)."""
    spark = messages.sparkSession

    def save(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={number}")

    before = (
        spark.read.schema(_STATE).parquet(f"{root}/state/batch_id={number - 1}") if number
        else spark.createDataFrame([], _STATE)
    )
    seen = decode_messages(messages, keep=("published_at",)).groupBy(
        "center", minute_of(F.col("published_at")).alias("minute")
    ).agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))
    spans = seen.select("center", "first", "last", F.lit(False).alias("alerted")).union(
        before.select("center", F.col("last_seen").alias("first"), "last_seen", "alerted")
    )
    path = f"{root}/spans/batch_id={number}"
    spans.write.mode("overwrite").parquet(path)
    spans = spark.read.schema(spans.schema).parquet(path)

    present = spans.select(F.max("last")).scalar()
    quiet = F.make_dt_interval(secs=F.lit(quiet_seconds))
    in_order = Window.partitionBy("center").orderBy("first", "last")
    followed = spans.where(F.col("center").isNotNull()).select("*", F.lead("first").over(in_order).alias("back_at"))
    silent = followed.withColumn("alert_at", F.col("last") + quiet).where(
        F.coalesce("back_at", present) > F.col("alert_at")
    )
    save(silent.where(~F.col("alerted")).select("center", F.col("last").alias("last_seen"), "alert_at"), "alerts")
    save(silent.where(F.col("back_at").isNotNull()).select("center", F.col("last").alias("last_seen"), "back_at"), "returns")
    state = spans.groupBy("center").agg(F.max(F.struct("last", "alerted")).alias("newest"))
    save(state.select(
        "center", F.col("newest.last").alias("last_seen"),
        (F.col("newest.alerted") | (F.col("newest.last") + quiet < present)).alias("alerted"),
    ), "state")


def start_silence_alerts(
    messages: DataFrame, root: str, trigger: dict | None = None, quiet_seconds: int = QUIET_SECONDS
) -> StreamingQuery:
    """Watch the stream ``messages``; alerts, returns, state and checkpoint lie below ``root``."""
    return (
        messages.select("published_at", "value").writeStream
        .foreachBatch(lambda batch, number: silence_step(batch, number, root, quiet_seconds))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()
    )


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """Every silence that raised an alert, and when it ended: ``center, last_seen, alert_at, back_at``."""
    alerts = spark.read.parquet(f"{root}/alerts").drop("batch_id")
    returns = spark.read.parquet(f"{root}/returns").drop("batch_id")
    return alerts.join(returns, ["center", "last_seen"], "left").select("center", "last_seen", "alert_at", "back_at")
