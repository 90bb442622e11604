"""Archive back ends: an in-process Derby database over JDBC, and day-partitioned Parquet.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from logtally.plans import archive as jobs
from logtally.plans import files
from logtally.sources import archive

ROWS = [
    (dt.datetime(2024, 1, 1, 0, 0, 1, 123000), "INFO", "Tokyo", "abc"),
    (dt.datetime(2024, 1, 1, 0, 0, 1, 123000), "INFO", "Tokyo", "abc"),
    (dt.datetime(2024, 1, 2, 23, 59, 59, 999000), "ERROR", "London", "x" * 3000),
]


def _rows(spark):
    return spark.createDataFrame(ROWS, "log_time_stamp timestamp_ntz, log_level string, log_center string, log_content string")


def test_jdbc_append_and_read(spark):
    url = f"jdbc:derby:memory:logs{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    archive.append_jdbc(_rows(spark), url, "logs", props)
    archive.append_jdbc(_rows(spark).limit(1), url, "logs", props)
    back = archive.read_jdbc(spark, url, "logs", props)
    got = sorted((r.log_time_stamp, r.log_level, r.log_center, len(r.log_content)) for r in back.collect())
    assert len(got) == 4
    assert got[0] == (dt.datetime(2024, 1, 1, 0, 0, 1, 123000), "INFO", "Tokyo", 3)
    assert got[-1][3] == 3000


def test_parquet_archive_prunes_days(spark, scratch):
    path = f"{scratch}/archive"
    archive.append_parquet(_rows(spark), path)
    archive.append_parquet(_rows(spark), path)
    table = archive.read_parquet(spark, path)
    assert table.count() == 6
    one_day = table.where(F.col("day") == dt.date(2024, 1, 2))
    assert one_day.count() == 2
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_day_range_scan_opens_only_its_days(spark, scratch):
    path = f"{scratch}/range-{uuid.uuid4().hex[:8]}"
    _rows(spark).write.parquet(f"{path}/log_archive.parquet")
    found = jobs.archive_day_range_scan(spark, path, "2024-01-02", "2024-01-03")
    assert [(r.day, r.log_center) for r in found.collect()] == [(dt.date(2024, 1, 2), "London")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    both = jobs.archive_day_range_scan(spark, path, "2024-01-01", "2024-01-02")
    assert both.count() == len(ROWS)


def test_text_export_keeps_line_breaks(spark, scratch):
    path = f"{scratch}/breaks-{uuid.uuid4().hex[:8]}"
    contents = ["a\nb", "a\\nb", "\\\n\r\\", "\\\\", "plain", "\r\n"]
    rows = [(ROWS[0][0], "INFO", "Tokyo", c) for c in contents]
    spark.createDataFrame(rows, _rows(spark).schema).write.parquet(f"{path}/log_archive.parquet")
    found = jobs.export_archive_text(spark, path, rows_per_file=2).collect()
    start = "2024-01-01 00:00:01.123   INFO     Tokyo "
    assert sorted(r.value for r in found) == sorted(start + c for c in contents)


def test_backfill_splits_lines_into_rows_and_rejects(spark, scratch):
    at = "2024-01-01 00:00:00.123"
    lines = [f"{at} INFO Tokyo disk is full", f"{at} INFO Tokyo", "2024-02-30 00:00:00.123 INFO Tokyo x",
             f"{at} INFO {'x' * 51} y", f"{at} INFO Tokyo disk is full"]
    listing = [(1, "logs/a.txt"), (2, "logs/inner/b.txt")]
    spark.createDataFrame(listing, "file_id long, path string").write.parquet(f"{scratch}/log_files.parquet")
    spark.createDataFrame([(f, n, v) for f, _ in listing for n, v in enumerate(lines, 1)],
                          "file_id long, line_no int, value string").write.parquet(f"{scratch}/log_lines.parquet")
    rows = files.backfill_archive_from_files(spark, scratch)
    time = dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert rows.columns == ["file_id", "line_no", "log_time_stamp", "log_level", "log_center", "log_content"]
    assert sorted(map(tuple, rows.collect())) == [(1, n, time, "INFO", "Tokyo", "disk") for n in (1, 5)]
    rejects = spark.read.parquet(rows.inputFiles()[0].rsplit("/rows/", 1)[0] + "/rejects")
    assert sorted((r.file_id, r.line_no, r.value, r.reason) for r in rejects.collect()) == [
        (1, 2, lines[1], "too_few_tokens"), (1, 3, lines[2], "bad_time"), (1, 4, lines[3], "too_long")]
