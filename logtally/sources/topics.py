"""Topics: an append-only stream of ``value`` messages, on Kafka or in a folder.

A folder topic is the output of Spark's file sink: its ``_spark_metadata``
log lists the committed files, a file-source reader of the folder follows
that log, and a restarted writer never commits a batch twice. A Kafka topic
uses Spark's Kafka source and sink (the connector must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_folder_topic(
    spark: SparkSession, path: str, schema: str, streaming: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages of a folder topic written by :func:`write_folder_topic`."""
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def write_folder_topic(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partition_by: tuple[str, ...] = ()
) -> StreamingQuery:
    """Append a stream to a folder topic, exactly once per micro-batch."""
    writer = df.writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a Kafka topic: value as text, with offset, partition and broker time."""
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic).option(
        "startingOffsets", starting
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "offset", "partition", F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value")
    )


def write_kafka_topic(
    df: DataFrame, servers: str, topic: str, checkpoint: str, key: str | None = None,
    trigger: dict | None = None, output_mode: str = "append",
) -> StreamingQuery:
    """Publish ``value`` (and optionally a key column) to a Kafka topic."""
    cols = [F.col("value")]
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    writer = (
        df.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("checkpointLocation", checkpoint).outputMode(output_mode)
    )
    return writer.trigger(**(trigger or {})).start()
