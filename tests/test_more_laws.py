"""More jobs against brute force or exact round trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from logtally.operators.totals import decode_totals
from logtally.plans import activity, archive, topic
from logtally.sources import archive as archive_io
from logtally.sources.tables import read_table


def test_anomalies_match_brute_force(spark, sf001):
    counts = topic.topic_window_counts(spark, sf001).where("center IS NOT NULL").collect()
    by_center = {}
    for r in counts:
        by_center.setdefault(r.center, {})[r.start] = r.log_count
    want = set()
    step = dt.timedelta(minutes=10)
    for center, seen in by_center.items():
        t, last = min(seen), max(seen)
        series = []
        while t <= last:
            series.append((t, seen.get(t, 0)))
            t += step
        for i, (start, n) in enumerate(series):
            if i < 36:
                continue
            prev = [c for _, c in series[max(0, i - 144):i]]
            mean = sum(prev) / len(prev)
            sd = math.sqrt(sum((c - mean) ** 2 for c in prev) / len(prev))
            if n > mean + 3 * sd and n >= 5:
                want.add((center, start, n))
    got = {(r.center, r.start, r.log_count) for r in activity.window_count_anomalies(spark, sf001).collect()}
    assert got == want


def test_center_name_variants_match_brute_force(spark, odd):
    rows = read_table(spark, odd, "log_archive").select("log_center").collect()
    raw = Counter(r.log_center for r in rows if r.log_center is not None)
    groups = {}
    for name in raw:
        groups.setdefault(name.strip().lower(), set()).add(name)
    want = {(norm, name, raw[name]) for norm, names in groups.items() if len(names) >= 2 for name in names}
    got = {(r.norm, r.log_center, r.rows) for r in archive.center_name_variants(spark, odd).collect()}
    assert got == want


def test_encoded_totals_decode_back(spark, odd):
    encoded = topic.encode_totals_json(spark, odd)
    back = decode_totals(encoded, keep=())
    want = Counter(tuple(r) for r in topic.topic_window_counts(spark, odd).collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_day_partitioned_archive_round_trip(spark, odd, scratch):
    table = read_table(spark, odd, "log_archive")
    archive_io.append_parquet(table, f"{scratch}/archive")
    back = archive_io.read_parquet(spark, f"{scratch}/archive")
    cols = ["log_time_stamp", "log_level", "log_center", "log_content"]
    assert Counter(tuple(r) for r in back.select(*cols).collect()) == Counter(tuple(r) for r in table.select(*cols).collect())
    nulls = back.where(F.col("log_time_stamp").isNull())
    assert nulls.count() == nulls.where(F.col("day").isNull()).count()
