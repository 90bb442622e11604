"""Reports on made-up changelog and topic messages, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from logtally.plans import reports

DAY = dt.datetime(2024, 1, 1)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def total(offset: int, published: float, start: int, center: str | None, count: int):
    times = {k: at(m).strftime("%Y-%m-%dT%H:%M:%S.000Z") for k, m in (("start", start), ("end", start + 10))}
    return offset, at(published), json.dumps(times | {"center": center, "log_count": count})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    day = 24 * 60
    totals = [
        total(1, 5, 0, "Tokyo", 2), total(2, 12, 0, "Tokyo", 6), total(3, 30, 0, "Tokyo", 6),
        total(4, 19, 10, "Tokyo", 6), total(5, 11, 0, None, 4),
        total(6, day + 15, day, "Tokyo", 5), total(7, 3 * day + 15, 3 * day, "Tokyo", 1),
    ]
    spark.createDataFrame(totals, "offset long, published_at timestamp, value string").write.parquet(
        f"{path}/totals_history.parquet"
    )

    def record(time):
        return json.dumps({"time": time, "logLevel": "INFO", "center": "Tokyo", "content": "x"})

    sent = [
        ("a", 1, 1, at(3), record("2024-01-01 00:01:00.000")), ("a", 1, 2, at(4), record("no time")),
        ("a", 1, 1, at(90), record("2024-01-01 00:01:00.000")),
        ("a", 2, 1, at(5), record("2024-01-01 00:06:00.000")), ("b", 3, 1, at(5), record("no time")),
    ]
    spark.createDataFrame(
        sent, "host string, file_id long, line_no int, published_at timestamp, value string"
    ).write.parquet(f"{path}/sent_records.parquet")
    return path


def test_settle_delay(spark, folder):
    minute = 60_000
    assert {tuple(r) for r in reports.totals_settle_delay(spark, folder).collect()} == {
        ("Tokyo", 4, 3, 2 * minute, 5 * minute, 5 * minute), (None, 1, 1, minute, minute, minute),
    }


def test_daily_report(spark, folder):
    got = {(r.day.day, r.center): tuple(r)[2:] for r in reports.daily_center_report(spark, folder).collect()}
    assert got == {
        (1, "Tokyo"): (12, 0.75, at(0), 6, None), (1, None): (4, 0.25, at(0), 4, None),
        (2, "Tokyo"): (5, 1.0, at(24 * 60), 5, -7), (4, "Tokyo"): (1, 1.0, at(72 * 60), 1, None),
    }


def test_ingest_lag(spark, folder):
    rows = reports.file_ingest_lag(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("a", 2, 60_000.0, 180_000)]
