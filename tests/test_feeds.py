"""Followed topics, fed bit by bit: every message once, whatever the restarts. All messages are made up."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtally.plans import feeds, topic
from logtally.sources.topics import read_folder_topic
from logtally.streaming.feed import start_feed
from logtally.streaming.resends import GROUPS, start_without_resends
from logtally.streaming.silence import read_silences, start_silence_alerts

T0 = datetime(2025, 3, 3)


def feed_in(spark, rows: list[tuple], schema: str, path: str, cuts: list[int], start) -> None:
    """Append ``rows`` to a topic cut after ``cuts`` rows; run ``start`` on it after each part, and once more."""
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        if low < high:
            spark.createDataFrame(rows[low:high], schema).coalesce(1).write.mode("append").parquet(path)
        start(read_folder_topic(spark, path, schema)).awaitTermination()
    start(read_folder_topic(spark, path, schema)).awaitTermination()


@pytest.mark.parametrize("cut", range(1, 7))
def test_feed_adds_the_same_wherever_it_stops(spark, scratch, cut):
    def total(center: str | None, count: int) -> str:
        found = {"start": "2025-03-03T00:00:00.000Z", "end": "2025-03-03T00:10:00.000Z", "center": center, "log_count": count}
        return json.dumps({k: v for k, v in found.items() if v is not None})

    values = [total("Tokyo", 3), total(None, 2), total("Tokyo", 5), total("Tokyo", 5), "{bad", total(None, 9), total("Tokyo", 6)]
    rows = [(i * 10, value) for i, value in enumerate(values)]
    feed_in(spark, rows, "offset long, value string", f"{scratch}/topic", [cut],
            lambda topic: start_feed(topic, f"{scratch}/out", f"{scratch}/checkpoint"))
    got = spark.read.parquet(f"{scratch}/out").orderBy("offset").collect()
    assert [(r.offset, r.value) for r in got] == rows
    assert [r.added for r in got] == [3, 2, 2, 0, None, 7, 1]


def test_windows_of_a_day_share_a_state(spark, scratch):
    """Windows of three days, some without a center, a start, an end or a readable count, and counts beyond 2**53."""
    draw = random.Random(6)
    rows, last, want = [], {}, []
    for offset in range(1500):
        minutes = draw.choice([None, *range(0, 3 * 1440, 60)])
        start = None if minutes is None else f"{T0 + timedelta(minutes=minutes):%Y-%m-%dT%H:%M:%S.000Z}"
        end = draw.choice([None, "2025-03-09T00:00:00.000Z"])
        center = draw.choice([None, "Tokyo", "tokyo", "London"])
        count = draw.choice([None, offset, 2**60 + offset])
        rows.append((offset, json.dumps({"start": start, "end": end, "center": center, "log_count": count})))
        want.append((offset, None if count is None else count - last.get((start, end, center), 0)))
        if count is not None:
            last[start, end, center] = count
    feed_in(spark, rows, "offset long, value string", f"{scratch}/topic", [400, 401, 900],
            lambda topic: start_feed(topic, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").select("offset", "added").collect())) == want
    # One state for each of four centers and three days, and one for each center's messages without a start.
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() == 16


def test_resends_are_dropped_for_an_hour(spark, scratch):
    draw = random.Random(4)
    minutes = sorted(draw.randrange(0, 600) for _ in range(120))
    schema = "offset long, published_at timestamp, file_id long, line_no int, value string"
    rows = [(i, T0 + timedelta(minutes=m), draw.randrange(2), draw.randrange(4), draw.choice(["{cut", "x"])) for i, m in enumerate(minutes)]
    feed_in(spark, rows, schema, f"{scratch}/topic", [30, 31, 90],
            lambda topic: start_without_resends(topic, f"{scratch}/out", f"{scratch}/checkpoint"))
    last, want = {}, []
    for offset, at, file_id, line_no, value in rows:
        if (file_id, line_no) not in last or at - last[file_id, line_no] >= timedelta(hours=1):
            last[file_id, line_no] = at
            want.append((offset, file_id, line_no, value))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == want


def test_remembered_lines_are_forgotten(spark, scratch):
    """Each part brings new lines, two hours later; the state must not grow with them."""
    schema = "offset long, published_at timestamp, file_id long, line_no int, value string"
    rows = [(i, T0 + timedelta(hours=2 * (i // 10)), i // 10, i % 10, "x") for i in range(50)]
    sizes = []

    def start(topic):
        query = start_without_resends(topic, f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        sizes.extend(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:] if p["stateOperators"])
        return query

    feed_in(spark, rows, schema, f"{scratch}/topic", [10, 20, 30, 40], start)
    assert max(sizes) <= 20 and spark.read.parquet(f"{scratch}/out").count() == 50


def test_lines_sent_at_the_time_of_a_stop_are_passed_on(spark, scratch):
    schema = "offset long, published_at timestamp, file_id long, line_no int, value string"
    rows = [(i, T0 + timedelta(minutes=m), 1, i, "x") for i, m in enumerate([0, 5, 5, 6])]
    feed_in(spark, rows, schema, f"{scratch}/topic", [2],
            lambda topic: start_without_resends(topic, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1, 2, 3]


def test_lines_share_groups_and_are_forgotten_there(spark, scratch):
    """Three parts of 9,000 new lines, two hours apart, and lines without a file or number among them."""
    schema = "offset long, published_at timestamp, file_id long, line_no int, value string"
    lines = [(None, 5), (None, None), (2**62 + 1, None), *((2**62 + i // 100, i % 100) for i in range(8997))]
    rows = [(9000 * part + i, T0 + timedelta(hours=2 * part), *line, "x") for part in range(3) for i, line in enumerate(lines)]
    again = [(30_000 + i, T0 + timedelta(hours=4, minutes=59), *line, "x") for i, line in enumerate(lines)]
    feed_in(spark, rows + again, schema, f"{scratch}/topic", [9000, 18_000, 27_000],
            lambda topic: start_without_resends(topic, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == [(r[0], *r[2:]) for r in rows]
    kept = spark.read.format("statestore").load(f"{scratch}/checkpoint").select("value.groupState.*")
    assert kept.count() <= GROUPS
    assert kept.agg(F.sum(F.size("passed"))).first()[0] == len(lines)


def silences(rows: list[tuple]) -> list[tuple]:
    quiet, by_center, out = timedelta(minutes=10), {}, []
    for at, value in rows:
        by_center.setdefault(json.loads(value).get("center"), []).append(at)
    now = max(at for at, _ in rows)
    for center, times in by_center.items():
        if center is not None:
            out += [(center, a, a + quiet, b) for a, b in zip(times, times[1:]) if b - a > quiet]
            out += [(center, times[-1], times[-1] + quiet, None)] if now - times[-1] > quiet else []
    return sorted(out, key=str)


@pytest.mark.parametrize("cuts", [[], [1, 2, 3], [20, 40, 41, 60]])
def test_one_alert_for_each_silence(spark, scratch, cuts):
    draw = random.Random(8)
    seconds = sorted(draw.choice([0, 1, 3600, 7200]) + draw.randrange(3000) for _ in range(80)) + [12_000]
    rows = [(T0 + timedelta(seconds=s), json.dumps({"center": draw.choice(["Tokyo", "Moscow", "London", None])}))
            for s in seconds]
    feed_in(spark, rows, "published_at timestamp, value string", f"{scratch}/topic", cuts,
            lambda topic: start_silence_alerts(topic, f"{scratch}/silences"))
    got = read_silences(spark, f"{scratch}/silences").collect()
    assert sorted(map(tuple, got), key=str) == silences(rows)


def test_an_alert_does_not_wait_for_the_center(spark, scratch):
    rows = [(T0, '{"center":"Tokyo"}'), (T0 + timedelta(minutes=10), "{bad"), (T0 + timedelta(minutes=11), "{bad")]
    raised = []

    def start(topic):
        query = start_silence_alerts(topic, f"{scratch}/silences")
        query.awaitTermination()
        raised.append(spark.read.parquet(f"{scratch}/silences/alerts").count())
        return query

    feed_in(spark, rows, "published_at timestamp, value string", f"{scratch}/topic", [1, 2], start)
    assert raised == [0, 0, 1, 1]


def test_compacted_changelog_keeps_totals_and_new_messages(spark, sf001, scratch):
    from logtally.operators.changelog import latest_totals
    from logtally.operators.totals import decode_totals

    changelog = spark.read.parquet(f"{sf001}/totals_history.parquet")
    half = changelog.approxQuantile("offset", [0.6], 0)[0]
    older = changelog.where(F.col("offset") <= half)
    first = feeds.compact_changelog(older, f"{scratch}/one")
    assert first.count() < older.count()

    def totals(df) -> Counter:
        return Counter(map(tuple, latest_totals(decode_totals(df), seq="offset").collect()))

    assert totals(first) == totals(older)
    # Readers of the old snapshot go on with messages that came later.
    assert totals(feeds.read_compacted(changelog, f"{scratch}/one")) == totals(changelog)
    again = feeds.compact_changelog(first.drop("tail"), f"{scratch}/two")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, first.collect()))


def test_lag_summaries_add_up(spark, scratch):
    """Quantiles of a day from the summaries of its windows, some of them stored in two parts."""
    draw = random.Random(2)
    lags = [int(draw.expovariate(1 / 5000)) - 500 for _ in range(40_000)]
    rows = [(T0 + timedelta(seconds=i * 2), T0 + timedelta(seconds=i * 2, milliseconds=lag), "Tokyo") for i, lag in enumerate(lags)]
    events = spark.createDataFrame(rows, "entry_time timestamp, published_at timestamp, center string")
    odd_ms = F.unix_millis("published_at") % 2 == 1
    topic.lag_summaries(events.where(odd_ms)).write.parquet(f"{scratch}/stored")
    topic.lag_summaries(events.where(~odd_ms)).write.mode("append").parquet(f"{scratch}/stored")
    merged = topic.merge_lag_summaries(spark.read.parquet(f"{scratch}/stored")).where("period = 'day'").collect()
    assert [r.messages for r in merged] == [40_000]
    for share, value in ((0.5, merged[0].p50), (0.95, merged[0].p95), (0.99, merged[0].p99)):
        assert value in lags
        assert sum(lag < value for lag in lags) / len(lags) - 0.01 <= share <= sum(lag <= value for lag in lags) / len(lags) + 0.01
