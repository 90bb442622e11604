"""Repairs, expiry and searches of the archive, with runs that break off. All rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtally.plans import maintenance
from logtally.plans.inputs import tables
from logtally.schemas import ARCHIVE, ARCHIVE_COLUMNS
from logtally.sources.versions import DayTable
from logtally.sources.word_index import index_new_files, search

T0 = datetime(2025, 3, 8, 22)


def rows(df) -> Counter:
    return Counter(map(tuple, df.select(*ARCHIVE_COLUMNS).collect()))


@pytest.fixture
def archive(spark):
    found = [(T0 + timedelta(minutes=7 * i), "INFO" if i % 3 else None, "Tokyo", f"disk {i % 5} Failed twice failed") for i in range(500)]
    found += [(None, "WARN", "Tokyo", "no time"), (T0, None, None, None)] + found[:9] * 2
    return maintenance.new_archive(spark, spark.createDataFrame(found, ARCHIVE))


def test_repair(spark, sf001, odd):
    for folder in (sf001, odd):
        t = tables(spark, folder)
        table = maintenance.new_archive(spark, t.archive_snapshot)
        before = rows(table.read())
        listed = {tuple(r)[:4]: (r.due, r.held) for r in maintenance.repair(table, t.sent_records).collect()}
        assert listed and all(before[row] == held != due for row, (due, held) in listed.items())
        want = before | Counter({row: due for row, (due, _) in listed.items()})
        want.update({row: due - want[row] for row, (due, _) in listed.items()})
        assert rows(table.read()) == +want
        assert maintenance.repair(table, t.sent_records).count() == 0


def test_many_copies_are_repeated(spark):
    times = spark.createDataFrame([(1,), (4096,), (4097,), (10_000,)], "n long")
    assert sorted(r["count"] for r in maintenance._repeated(times, "n").groupBy("n").count().collect()) == [1, 4096, 4097, 10_000]


def test_expiry_survives_breaking_off(archive, monkeypatch):
    before = rows(archive.read())
    cutoff = datetime(2025, 3, 10, 5, 30)

    def broken(self, log):
        raise OSError("made to fail after the counts were saved")

    with monkeypatch.context() as patch:
        patch.setattr(DayTable, "_commit", broken)
        with pytest.raises(OSError, match="made to fail"):
            maintenance.expire(archive, cutoff)
    assert rows(archive.read()) == before
    assert maintenance.expired_counts(archive).count() == 0

    old = Counter({row: n for row, n in before.items() if row[0] and row[0] < cutoff})
    for _ in range(2):  # a second run changes nothing
        counts = {tuple(r)[:3]: r.rows for r in maintenance.expire(archive, cutoff).collect()}
        want: Counter = Counter()
        for (at, level, center, _), n in old.items():
            want[at.replace(minute=0), center, level] += n
        assert counts == want
        assert rows(archive.read()) == before - old
    maintenance.expire(archive, datetime(2026, 1, 1))
    assert rows(archive.read()) == Counter({(None, "WARN", "Tokyo", "no time"): 1})
    assert sum(r.rows for r in maintenance.expired_counts(archive).collect()) == before.total() - 1


def test_a_table_can_lose_all_its_days(archive):
    archive.replace(archive.read().where("false"), F.lit(True))
    assert archive.version() == 2 and archive.read().count() == 0


def test_search_opens_only_files_that_match(spark, archive):
    index = f"{archive.root}/words"
    index_new_files(archive, index)
    new = spark.createDataFrame([(datetime(2025, 4, 1), "INFO", "Tokyo", "Übung DISK 3"), (datetime(2025, 4, 2), "INFO", "T", "other")], ARCHIVE)
    archive.replace(new.withColumn("day", F.to_date("log_time_stamp")), F.lit(False))
    entries = spark.read.parquet(index).count()
    index_new_files(archive, index)
    assert spark.read.parquet(index).count() == entries + 4  # only the new files were indexed

    for terms in (["disk"], ["FAILED", "3"], ["übung"], ["disk 3", "Disk"], ["nowhere"]):
        found = search(archive, index, *terms)
        wanted = {word for term in terms for word in term.lower().split()}
        want = Counter({row: n for row, n in rows(archive.read()).items() if wanted <= set((row[3] or "").lower().split())})
        assert rows(found) == want
        opened = {name.rsplit("/", 1)[0][-14:] for name in found.inputFiles()}
        assert opened == {f"day={row[0]:%Y-%m-%d}" for row in want}
    with pytest.raises(ValueError):
        search(archive, index, " - ")
