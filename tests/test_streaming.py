"""The streaming jobs, run in several availableNow runs on one checkpoint.

Inputs are small made-up record messages and log lines written by the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.operators.changelog import latest_totals
from logtally.operators.records import decode_messages, with_event_time
from logtally.operators.totals import decode_totals
from logtally.streaming import jobs
from logtally.streaming.replay import batch_watermarks, counted, group_batches, sum_counted

T0 = "2024-01-01 "

# Made-up late-data scenario: five files of (center, time) on 2024-01-01.
FILES = [
    [("Tokyo", "00:01:00.000"), ("Tokyo", "00:09:59.999"), ("London", "00:05:00.000")],
    [("Tokyo", "00:10:00.000"), ("Tokyo", "00:02:00.000")],
    [("London", "00:10:01.000")],
    [("Tokyo", "00:03:00.000")],
    [("Tokyo", "00:04:00.000"), ("Tokyo", "00:04:30.000"), ("Tokyo", "00:10:00.500")],
]

# What each run publishes: (window start minute, center, cumulative count).
EMITTED = [
    {(0, "Tokyo", 2), (0, "London", 1)},
    {(0, "Tokyo", 3), (10, "Tokyo", 1)},
    {(10, "London", 1)},
    set(),
    {(10, "Tokyo", 2)},
]


def _message(center: str, hms: str) -> str:
    record = {"time": T0 + hms, "logLevel": "INFO", "center": center, "content": "x"}
    return json.dumps(record, separators=(",", ":"))


def _write_topic_file(topic: str, index: int, rows) -> None:
    os.makedirs(topic, exist_ok=True)
    frame = pd.DataFrame(
        {"path": [f"f{index}"] * len(rows), "line_no": list(range(1, len(rows) + 1)),
         "value": [_message(c, t) for c, t in rows]}
    )
    frame["line_no"] = frame["line_no"].astype("int32")
    frame.to_parquet(os.path.join(topic, f"part-{index:04d}.parquet"), index=False)


def _emitted(spark, changelog: str, batch_ids) -> set:
    if not batch_ids:
        return set()
    out = set()
    for batch_id in batch_ids:
        rows = decode_totals(spark.read.parquet(f"{changelog}/batch_id={batch_id}"), keep=()).collect()
        out |= {(r.start.minute, r.center, r.log_count) for r in rows}
    return out


def test_totals_stream_across_restarts_matches_rule_and_replay(spark, scratch):
    topic, changelog, ckpt = f"{scratch}/topic", f"{scratch}/changelog", f"{scratch}/ckpt"
    seen = set()
    for index, rows in enumerate(FILES):
        _write_topic_file(topic, index, rows)
        q = jobs.start_totals(spark, topic, changelog, ckpt)
        q.awaitTermination()
        batches = sorted(int(p.split("=")[1]) for p in os.listdir(changelog) if p.startswith("batch_id="))
        new = [b for b in batches if b not in seen]
        seen |= set(new)
        assert _emitted(spark, changelog, new) == EMITTED[index], f"run {index}"

    final = latest_totals(decode_totals(jobs.read_changelog(spark, changelog), keep=("seq",)))
    got = {(r.start.minute, r.center, r.log_count) for r in final.collect()}
    assert got == {(0, "Tokyo", 3), (0, "London", 1), (10, "Tokyo", 2), (10, "London", 1)}
    assert sum(c for _, _, c in got) == 7

    # The batch replay with one batch per file gives the same totals.
    msgs = spark.createDataFrame(
        [(i, _message(c, t)) for i, rows in enumerate(FILES) for c, t in rows], "file int, value string"
    )
    events = with_event_time(decode_messages(msgs, keep=("file",)))
    groups = group_batches(events, ["file"])
    per_file = groups.groupBy("file").agg(F.max("batch_max").alias("batch_max"))
    marks = batch_watermarks(per_file, ["file"], ["file"], [F.lit(0)])
    replayed = sum_counted(
        groups.join(marks, "file", "left").withColumn("counted", counted(F.col("end"), F.col("watermark")))
    )
    assert {(r.start.minute, r.center, r.log_count) for r in replayed.collect()} == got


def _write_log_file(folder: str, name: str, lines: list[str], when: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (when, when))


def test_ingest_restart_sends_each_file_once(spark, scratch):
    logs = f"{scratch}/logs"
    line = "2024-01-01 00:00:0{}.000   INFO    Tokyo abc{}"
    _write_log_file(logs, "a.txt", [line.format(1, 1), line.format(1, 1), "   "], 1_700_000_000)
    _write_log_file(logs, "b.txt", [line.format(2, 2), "2024-01-01 00:00:02.000 WARN\tLondon x y\r"], 1_700_000_100)
    # Files still being written or hidden are not published.
    _write_log_file(f"{logs}/inner", "c.txt", [line.format(3, 3)], 1_700_000_200)
    _write_log_file(logs, "_d.txt", [line.format(4, 4)], 1_700_000_300)
    _write_log_file(logs, ".e.txt", [line.format(5, 5)], 1_700_000_400)

    root = f"{scratch}/out"
    args = (spark, logs, f"{root}/topic", f"{root}/rejects", f"{root}/ckpt")
    jobs.await_all(jobs.start_ingest(*args))
    _write_log_file(logs, "f.txt", [line.format(6, 6)], 1_700_000_500)
    jobs.await_all(jobs.start_ingest(*args))
    jobs.await_all(jobs.start_ingest(*args))

    topic = spark.read.parquet(f"{root}/topic")
    rows = sorted((os.path.basename(r.path), r.line_no, json.loads(r.value)["content"]) for r in topic.collect())
    assert rows == [
        ("a.txt", 1, "abc1"), ("a.txt", 2, "abc1"), ("b.txt", 1, "abc2"), ("b.txt", 2, "x"), ("f.txt", 1, "abc6"),
    ]
    second = json.loads(topic.where(F.col("line_no") == 2).where(F.col("path").endswith("b.txt")).first().value)
    assert second == {"time": "2024-01-01 00:00:02.000", "logLevel": "WARN", "center": "London", "content": "x"}
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [(os.path.basename(r.path), r.line_no, r.raw, r.token_count) for r in rejects] == [("a.txt", 3, "   ", 0)]


def test_archive_restart_archives_each_message_once(spark, scratch):
    topic = f"{scratch}/topic"
    good = _message("Tokyo", "00:01:00.000")
    # Made-up messages: two copies of one valid message, then invalid ones.
    first = [good, good, "{bad"]
    second = ['{"time":"2024-01-01 00:00:00.5","logLevel":"INFO","center":"Tokyo","content":"x"}', good]
    root = f"{scratch}/out"
    for index, values in enumerate([first, second]):
        frame = pd.DataFrame({"path": ["p"] * len(values), "line_no": list(range(len(values))), "value": values})
        frame["line_no"] = frame["line_no"].astype("int32")
        os.makedirs(topic, exist_ok=True)
        frame.to_parquet(f"{topic}/part-{index}.parquet", index=False)
        jobs.await_all(jobs.start_archive(spark, topic, f"{root}/archive", f"{root}/rejects", f"{root}/ckpt"))
    jobs.await_all(jobs.start_archive(spark, topic, f"{root}/archive", f"{root}/rejects", f"{root}/ckpt"))

    archive = spark.read.parquet(f"{root}/archive")
    assert archive.count() == 3
    assert {r.log_time_stamp for r in archive.collect()} == {dt.datetime(2024, 1, 1, 0, 1)}
    assert archive.where(F.col("day") == dt.date(2024, 1, 1)).count() == 3
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/rejects").collect())
    assert reasons == ["bad_time", "not_json"]


@pytest.mark.parametrize("errors_only", [False, True])
def test_error_totals_use_watermark_of_all_messages(spark, scratch, errors_only):
    topic, changelog, ckpt = f"{scratch}/topic", f"{scratch}/changelog", f"{scratch}/ckpt"
    rows_1 = [("Tokyo", "00:15:00.000")]
    rows_2 = [("Tokyo", "00:05:00.000")]
    for index, rows in enumerate([rows_1, rows_2]):
        frame = pd.DataFrame({"path": ["p"] * len(rows), "line_no": [1] * len(rows),
                              "value": [_message(c, t).replace("INFO", "ERROR") for c, t in rows]})
        frame["line_no"] = frame["line_no"].astype("int32")
        os.makedirs(topic, exist_ok=True)
        frame.to_parquet(f"{topic}/part-{index}.parquet", index=False)
        jobs.start_totals(spark, topic, changelog, ckpt, errors_only=errors_only).awaitTermination()
    final = latest_totals(decode_totals(jobs.read_changelog(spark, changelog), keep=("seq",))).collect()
    assert {(r.start.minute, r.log_count) for r in final} == {(10, 1)}


def test_minute_totals_match_replay_with_split_minutes(spark, scratch):
    from pyspark.sql import Window

    from logtally.sources.topics import read_folder_topic
    from logtally.streaming import batched_totals
    from logtally.streaming.replay import minute_of, topic_groups

    # Made-up messages: (broker time, center, event time); minute 00:12 is
    # split over two files and late rows arrive after their window closed.
    rows = [
        ("00:10:05", "Tokyo", "00:09:59.000"), ("00:10:30", "Tokyo", "00:10:20.000"),
        ("00:11:10", "London", "00:11:00.000"), ("00:12:01", "Tokyo", "00:05:00.000"),
        ("00:12:40", None, "00:12:30.000"),
        ("00:12:50", "Tokyo", "00:08:00.000"), ("00:13:00", "Tokyo", "00:20:01.000"),
        ("00:13:30", "London", "00:19:00.000"), ("00:14:00", "London", "00:10:00.500"),
        ("00:14:10", "Tokyo", "bad"), ("00:21:00", "Tokyo", "00:20:30.000"),
    ]
    files = [rows[:4], rows[4:9], rows[9:]]

    def message(center, t):
        record = {"time": T0 + t, "logLevel": "INFO", "content": "x"}
        if center is not None:
            record["center"] = center
        return json.dumps(record, separators=(",", ":"))

    topic = f"{scratch}/topic"
    os.makedirs(topic, exist_ok=True)
    offset = 0
    for index, chunk in enumerate(files):
        frame = pd.DataFrame({
            "offset": list(range(offset, offset + len(chunk))),
            "partition": [0] * len(chunk),
            "published_at": [pd.Timestamp(T0 + b, tz="UTC") for b, _, _ in chunk],
            "value": [message(c, t) for _, c, t in chunk],
        })
        frame["partition"] = frame["partition"].astype("int32")
        frame["published_at"] = frame["published_at"].astype("datetime64[us, UTC]")
        offset += len(chunk)
        frame.to_parquet(f"{topic}/part-{index}.parquet", index=False)
        source = read_folder_topic(spark, topic, "offset bigint, partition int, published_at timestamp, value string")
        batched_totals.start_batched_totals(batched_totals.by_minute(source), f"{scratch}/totals").awaitTermination()

    published = spark.read.parquet(f"{scratch}/totals/changelog").select("batch_id", F.col("batch").alias("minute"), "value")
    changes = decode_totals(published, keep=("batch_id", "minute"))
    per_minute = changes.groupBy("minute", "start", "end", "center").agg(
        F.max_by("log_count", "batch_id").alias("log_count")
    )
    final = batched_totals.read_totals(spark, f"{scratch}/totals")

    msgs = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(T0 + b), message(c, t)) for i, (b, c, t) in enumerate(rows)],
        "offset long, published_at timestamp, value string",
    )
    events = with_event_time(decode_messages(msgs, keep=("offset", "published_at"))).withColumn(
        "batch", minute_of(F.col("published_at"))
    )
    groups = topic_groups(events).where("counted")
    per_key = groups.groupBy("batch", "start", "end", "center").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("start", "end", "center").orderBy("batch")
    replay_log = per_key.select("batch", "start", "end", "center", F.sum("n").over(w).alias("log_count"))
    key = lambda r: (r[0], r[1], r[2] or "", r[3])
    got_log = sorted((tuple(r) for r in per_minute.select("minute", "start", "center", "log_count").collect()), key=key)
    want_log = sorted((tuple(r) for r in replay_log.select("batch", "start", "center", "log_count").collect()), key=key)
    assert got_log == want_log
    got = {(r.start.minute, r.center, r.log_count) for r in final.collect()}
    # London 00:19 shares broker minute 00:13 with the 00:20:01 row, so it still counts;
    # London 00:10:00.500 arrives after that minute and is dropped.
    assert got == {(0, "Tokyo", 1), (10, "Tokyo", 1), (10, "London", 2), (10, None, 1),
                   (20, "Tokyo", 2)}
