"""Folding a made-up changelog into latest totals, axis and chart series."""

from __future__ import annotations

import datetime as dt

from logtally.operators import changelog as ops

D = dt.datetime(2024, 1, 1)


def at(minute: int) -> dt.datetime:
    return D + dt.timedelta(minutes=minute)


ROWS = [
    (0, at(0), at(10), "Tokyo", 2),
    (1, at(0), at(10), "Tokyo", 3),
    (2, at(20), at(30), "Paris", 9),
    (3, at(10), at(20), "Tokyo", 1),
    (4, at(10), at(20), "London", 4),
    (4, at(10), at(20), "London", 4),
    (5, at(10), at(20), None, 6),
]


def _log(spark):
    return spark.createDataFrame(ROWS, "seq long, start timestamp, end timestamp, center string, log_count long")


def _labels(spark):
    names = ["Tokyo", "Beijing", "Istanbul", "London", "Moscow"]
    return spark.createDataFrame([(i, n, "#000") for i, n in enumerate(names)], "position int, label string, color string")


def test_latest_and_filter(spark):
    latest = ops.latest_totals(_log(spark))
    got = {(r.end, r.center, r.log_count) for r in latest.collect()}
    assert got == {(at(10), "Tokyo", 3), (at(20), "Tokyo", 1), (at(20), "London", 4), (at(30), "Paris", 9), (at(20), None, 6)}
    kept = {(r.end, r.center) for r in ops.keep_centers(latest, _labels(spark)).collect()}
    assert kept == {(at(10), "Tokyo"), (at(20), "Tokyo"), (at(20), "London")}


def test_axis_and_series(spark):
    log = _log(spark)
    axis = ops.window_axis(log)
    assert {(r.end, r.first_seq) for r in axis.collect()} == {(at(10), 0), (at(20), 3), (at(30), 2)}
    ordered = [(r.position, r.end) for r in ops.ordered_axis(axis).collect()]
    assert ordered == [(0, at(10)), (1, at(30)), (2, at(20))]
    series = {r.end: r.asDict() for r in ops.center_series(ops.latest_totals(log), axis, _labels(spark)).collect()}
    assert series[at(10)]["Tokyo"] == 3 and series[at(10)]["London"] is None
    assert series[at(20)]["Tokyo"] == 1 and series[at(20)]["London"] == 4
    assert all(series[at(30)][c] is None for c in ("Tokyo", "Beijing", "Istanbul", "London", "Moscow"))


def test_merge_is_idempotent_and_order_free(spark):
    log = _log(spark).withColumnRenamed("seq", "offset")
    empty = log.limit(0)
    a = log.where("offset < 3")
    b = log.where("offset >= 3")
    once = ops.merge_totals(ops.merge_totals(empty, a), b)
    twice = ops.merge_totals(once, b)
    reverse = ops.merge_totals(ops.merge_totals(empty, b), a)
    key = lambda df: sorted((r.end, r.center or "", r.log_count, r.offset) for r in df.collect())
    assert key(once) == key(twice) == key(reverse)
