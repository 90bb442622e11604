"""Jobs that are stopped and started again equal jobs that ran through."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

from logtally.plans import files, restarts, streams, topic


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def messages(df) -> Counter:
    return Counter((r.file_id, r.line_no, json.dumps(json.loads(r.value))) for r in df.collect())


def test_archive_restart_equals_one_run(spark, sf001):
    assert rows(restarts.archive_restart(spark, sf001)) == rows(topic.archive_log_records(spark, sf001))


def test_ingest_restart_equals_one_run(spark, sf001):
    assert messages(restarts.ingest_restart(spark, sf001)) == messages(files.encode_log_json(spark, sf001))


def test_restarted_totals_equal_the_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        assert rows(restarts.restart_streams(spark, folder, parts=3)) == rows(streams.replayed_totals(spark, folder))


def test_all_streams_equal_the_replay_of_files(spark, sf001):
    want = rows(files.file_stream_totals(spark, sf001))
    for parts in (1, 3):
        assert rows(restarts.run_all_streams(spark, sf001, parts)) == want


def test_files_with_any_name_are_ingested(spark, tmp_path):
    """Made-up log files whose names need escaping in a path."""
    when = datetime(2025, 3, 12, 20, 20)
    names = ["logs/a b.txt", "logs/50%25 c+d.txt", "logs/plain.txt"]
    spark.createDataFrame(
        [(i, name, when + timedelta(minutes=i)) for i, name in enumerate(names)],
        "file_id long, path string, modified_at timestamp",
    ).write.parquet(f"{tmp_path}/log_files.parquet")
    spark.createDataFrame(
        [(i, 1, f"2025-03-12 20:19:39.20{i}   INFO   Tokyo made up") for i in range(len(names))],
        "file_id long, line_no int, value string",
    ).write.parquet(f"{tmp_path}/log_lines.parquet")
    found = restarts.ingest_restart(spark, str(tmp_path)).collect()
    assert sorted((r.file_id, r.line_no) for r in found) == [(0, 1), (1, 1), (2, 1)]


def expected_files(spark, folder) -> list[tuple]:
    """Each file's account, one file after the other in plain Python."""
    from logtally.operators.records import check_messages
    from logtally.plans.inputs import tables
    from logtally.operators.records import decode_messages, with_event_time

    sent = tables(spark, folder).sent_records
    valid = {r.offset for r in check_messages(sent).where("reason IS NULL").select("offset").collect()}
    by_file: dict[int, list] = {}
    for r in with_event_time(decode_messages(sent, keep=("offset", "file_id"))).orderBy("offset").collect():
        by_file.setdefault(r.file_id, []).append(r)
    newest, out, totals = None, [], Counter()
    late_totals = []
    for position, (file_id, found) in enumerate(by_file.items()):
        watermark = newest and newest - timedelta(seconds=1)
        late: Counter = Counter()
        for r in found:
            if r.entry_time is None:
                continue
            start = r.entry_time.replace(minute=r.entry_time.minute // 10 * 10, second=0, microsecond=0)
            key = (start, start + timedelta(minutes=10), r.center)
            totals[key] += 1
            if watermark is not None and key[1] <= watermark:
                late[key] += 1
        timed = [r.entry_time for r in found if r.entry_time]
        archived = sum(r.offset in valid for r in found)
        n_late = late.total()
        out.append((position, file_id, watermark, len(found), archived, len(found) - archived,
                    len(timed) - n_late, n_late, len(found) - len(timed)))
        late_totals += [(file_id, *key, n, totals[key]) for key, n in late.items()]
        newest = max([newest, *timed], key=lambda t: t or datetime.min) if timed else newest
    return [out, late_totals]


def test_consumers_account_for_every_message(spark, sf001):
    accounts, corrections = expected_files(spark, sf001)
    assert rows(restarts.run_consumers_per_file(spark, sf001)) == Counter(accounts)
    assert rows(restarts.correct_late_totals(spark, sf001)) == Counter(corrections)
