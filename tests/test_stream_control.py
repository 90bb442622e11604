"""Running several streams together, following tables, and instants in the changelog."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtally.operators.totals import decode_totals
from logtally.sources.tables import read_table, stream_table
from logtally.sources.topics import write_folder_topic
from logtally.streaming import jobs


def test_one_failure_stops_every_stream(spark, scratch):
    def start(name, step):
        rate = spark.readStream.format("rate").load()
        return rate.writeStream.foreachBatch(step).option(
            "checkpointLocation", os.path.join(scratch, name)).trigger(processingTime="1 second").start()

    def broken(batch, batch_id):
        raise ValueError("made to fail")

    queries = {"first": start("first", lambda batch, batch_id: None), "second": start("second", broken)}
    with pytest.raises(StreamingQueryException, match="made to fail"):
        jobs.await_all(queries)
    assert not any(q.isActive for q in queries.values())


def test_a_followed_table_is_read_once_per_checkpoint(spark, sf0001, scratch):
    for _ in range(2):
        rows = stream_table(spark, sf0001, "log_messages")
        jobs.await_all({"copy": write_folder_topic(rows, f"{scratch}/copy", f"{scratch}/checkpoint")})
    assert spark.read.parquet(f"{scratch}/copy").count() == read_table(spark, sf0001, "log_messages").count()


def test_scans_feed_their_filters_without_a_shuffle(spark, sf0001):
    from logtally.plans import topic

    plan = topic.topic_window_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("text, expected", [
    ("2025-03-03T10:00:00.000Z", dt.datetime(2025, 3, 3, 10)),
    ("2025-03-03T10:00:00Z", dt.datetime(2025, 3, 3, 10)),
    ("2025-03-03T10:00Z", dt.datetime(2025, 3, 3, 10)),
    ("2025-03-03T13:00:00+03:00", dt.datetime(2025, 3, 3, 10)),
    ("2025-03-03T10:00:00", None),
    ("2025-03-03", None),
])
def test_changelog_instants(spark, text, expected):
    value = f'{{"start":"{text}","end":"{text}","center":"Tokyo","log_count":3}}'
    row = decode_totals(spark.range(1).select(F.lit(1).alias("offset"), F.lit(value).alias("value"))).first()
    assert (row.start, row.end, row.center, row.log_count) == (expected, expected, "Tokyo", 3)
