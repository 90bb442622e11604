"""Readers of the totals changelog: replay it from its first message, then follow it.

The changelog carries cumulative counts. A reader that adds things up (an alert, a
bill, a rate per minute) needs to know what each message adds. That takes the
last count of its window and center, which Spark keeps for the reader as keyed state.
Every reader has a checkpoint of its own with its position and these counts. So each one
sees every message, and a restarted one goes on where it stopped.

Spark calls Python once for each key and micro-batch, which costs far more than the few messages
of one window. So a key is a center's day, and its state holds one number for each window of that
day. Where days and centers are many millions, let Spark keep them on disk: set
``spark.sql.streaming.stateStore.providerClass`` to its RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.functions.times import window_start
from logtally.operators.totals import decode_totals
from logtally.sources.topics import write_folder_topic

DAY_SECONDS = 86_400


def _differences(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Each message's count minus the one before it in its window; the last counts stay in ``state``."""
    messages = pd.concat(parts).sort_values("offset", ignore_index=True)
    last = {}
    if state.exists:
        starts, ends, counts = state.get
        last = dict(zip(zip(starts, ends), counts))
    added = []
    for start, end, count in zip(messages["start"], messages["end"], messages["log_count"]):
        if count is None:
            added.append(None)
        else:
            added.append(int(count) - last.get((start, end), 0))
            last[start, end] = int(count)
    if last:
        state.update(([start for start, _ in last], [end for _, end in last], list(last.values())))
    messages["added"] = pd.array(added, dtype="Int64")
    yield messages[["offset", "value", "start", "end", "center", "added"]]


def added_by_message(changelog: DataFrame) -> DataFrame:
    """What each message of the stream ``changelog`` (``offset, value``) adds to its window's total.

    ``added`` is the message's count minus that of the message before it with the same start, end
    and center, or its whole count if it is the first. A null center is one of its own.
    Messages must come in order of ``offset`` from batch to batch; within a batch any order will
    do. A message without a readable count adds null and is skipped by the next one.
    """
    decoded = decode_totals(changelog, keep=("offset", "value"))
    # Numbers go as text, since pandas turns whole numbers beside a null into inexact ones.
    by_day = decoded.select(
        "offset", "value", "center", F.col("log_count").cast("string"),
        *[F.unix_micros(name).cast("string").alias(name) for name in ("start", "end")],
        F.unix_micros(window_start(F.col("start"), DAY_SECONDS)).alias("day"),
    ).groupBy("center", "day")
    added = by_day.applyInPandasWithState(
        _differences, "offset long, value string, start string, end string, center string, added long",
        "starts array<string>, ends array<string>, counts array<long>", "append", GroupStateTimeout.NoTimeout,
    )
    times = {name: F.timestamp_micros(F.col(name).cast("long")) for name in ("start", "end")}
    return added.withColumns(times)


def start_feed(changelog: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start one reader of the stream ``changelog``; it writes each message once, with what it adds, to ``out``."""
    return write_folder_topic(added_by_message(changelog), out, checkpoint, trigger)
