"""Pass each log line on once, although the ingest may send some again after a restart."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.sources.topics import write_folder_topic

#: A line is remembered for one hour after it was passed on, in microseconds.
REMEMBERED = 3_600_000_000
#: Lines are dealt to this many groups. Python is called once for each group and micro-batch, not for each line.
GROUPS = 4096


def _first_copies(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of a group's lines whose line was not passed on within the hour before them."""
    if state.hasTimedOut:
        state.remove()
        return
    messages = pd.concat(parts).sort_values(["sent", "offset"], ignore_index=True)
    last = {}
    if state.exists:
        file_ids, line_nos, times = state.get
        last = dict(zip(zip(file_ids, line_nos), times))
    passed = []
    for *line, sent in zip(*[messages[name].tolist() for name in ("file_id", "line_no", "sent")]):
        before = last.get(tuple(line))
        passed.append(before is None or sent - before >= REMEMBERED)
        if passed[-1]:
            last[tuple(line)] = sent
    # Later batches bring only messages sent after these.
    last = {line: time for line, time in last.items() if sent - time < REMEMBERED}
    state.update(([file_id for file_id, _ in last], [line_no for _, line_no in last], list(last.values())))
    # Times decide what is a resend. The timer only frees memory, so it may ring late.
    state.setTimeoutTimestamp(max((max(last.values()) + REMEMBERED) // 1000, state.getCurrentWatermarkMs()) + 1)
    yield messages.loc[passed, ["offset", "file_id", "line_no", "value"]]


def first_copies(messages: DataFrame) -> DataFrame:
    """The stream ``messages`` (``offset, published_at, file_id, line_no, value``) without resends.

    A message is a resend when one of the same file and line was passed on less than an
    hour before it; its text does not matter. A dropped message does not extend the hour. A group forgets
    the lines passed on an hour or more before its newest message, and is removed an hour after the
    last line it passed on, so the state does not grow with the stream. Messages must come in order
    of ``published_at`` from batch to batch.
    """
    # Spark drops what is not newer than the watermark, and a batch may begin at the time the last one ended.
    timed = messages.withWatermark("published_at", "1 millisecond").select(
        "offset", "published_at", "value", F.unix_micros("published_at").alias("sent"),
        # As text, since pandas turns whole numbers beside a null into inexact ones.
        F.col("file_id").cast("string"), F.col("line_no").cast("string"),
        F.pmod(F.xxhash64("file_id", "line_no"), F.lit(GROUPS)).alias("group"),
    )
    return timed.groupBy("group").applyInPandasWithState(
        _first_copies, "offset long, file_id string, line_no string, value string",
        "file_ids array<string>, line_nos array<string>, passed array<long>", "append",
        GroupStateTimeout.EventTimeTimeout,
    ).select("offset", F.col("file_id").cast("long"), F.col("line_no").cast("int"), "value")


def start_without_resends(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the messages that :func:`first_copies` passes on to the topic ``out``, each once across restarts."""
    return write_folder_topic(first_copies(messages), out, checkpoint, trigger)
