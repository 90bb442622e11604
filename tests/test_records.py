"""Line splitting, JSON decoding, time parsing and archive checks on odd inputs.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.operators.records import (
    check_messages,
    decode_messages,
    encode_records,
    format_archive_lines,
    parse_lines,
    parse_rejects,
    to_archive_rows,
    validate_messages,
    with_event_time,
    with_reject_reason,
)

T = "2024-01-01 00:00:00.123"

LINES = [
    (1, f"{T}   INFO     Tokyo abc", (T, "INFO", "Tokyo", "abc")),
    (2, f"{T}\tWARN\tLondon\tabc", (T, "WARN", "London", "abc")),
    (3, f"{T} ERROR Moscow disk is full", (T, "ERROR", "Moscow", "disk")),
    (4, f"{T} INFO Tokyo abc ", (T, "INFO", "Tokyo", "abc")),
    (5, f" {T} INFO Tokyo abc", (T, "INFO", "Tokyo", "abc")),
    (6, f"{T} TRACE Paris abc", (T, "TRACE", "Paris", "abc")),
    (7, f"{T} INFO New York abc", (T, "INFO", "New", "York")),
    (8, "a b c d e", ("a b", "c", "d", "e")),
    (9, f"{T} INFO Tokyo abc\r", (T, "INFO", "Tokyo", "abc")),
    (10, f"{T} INFO Tōkyō x ñ", (T, "INFO", "Tōkyō x", "ñ")),
    (11, f"{T} INFO Tokyo ", None),
    (12, " ", None),
    (13, "", None),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(1, n, v) for n, v, _ in LINES], "file_id long, line_no int, value string")


def test_parse_lines(lines):
    got = {r.line_no: (r.time, r.logLevel, r.center, r.content) for r in parse_lines(lines).collect()}
    assert got == {n: want for n, _, want in LINES if want is not None}


def test_parse_rejects(lines):
    got = {(r.line_no, r.raw, r.token_count) for r in parse_rejects(lines).collect()}
    assert got == {(11, f"{T} INFO Tokyo ", 4), (12, " ", 0), (13, "", 0)}


def test_parse_fail_mode_stops(lines):
    with pytest.raises(Exception, match="fewer than five tokens"):
        parse_lines(lines, on_error="fail").collect()


def test_parse_tag_mode_keeps_every_line(lines):
    rows = parse_lines(lines, on_error="tag").collect()
    assert len(rows) == len(LINES)
    assert {r.line_no for r in rows if r.error} == {11, 12, 13}


def test_full_content_keeps_the_rest(lines):
    got = {r.line_no: r.content for r in parse_lines(lines, full_content=True).collect()}
    assert got[3] == "disk is full" and got[7] == "York abc" and got[1] == "abc"


def test_encode_then_decode_round_trip(spark, lines):
    records = parse_lines(lines)
    encoded = encode_records(records).withColumnRenamed("line_no", "offset")
    decoded = decode_messages(encoded)
    want = {(r.line_no, r.time, r.logLevel, r.center, r.content) for r in records.collect()}
    got = {(r.offset, r.time, r.logLevel, r.center, r.content) for r in decoded.collect()}
    assert got == want


MESSAGES = [
    ('{"time":"T","logLevel":"INFO","center":"Tokyo","content":"x"}', ("T", "INFO", "Tokyo", "x"), True),
    ('{"time":"T","logLevel":"INFO","center":"Tokyo","content":"x","z":1}', ("T", "INFO", "Tokyo", "x"), True),
    ('{"time":"T","logLevel":"INFO","content":"x"}', ("T", "INFO", None, "x"), False),
    ('{"time":"T","logLevel":"INFO","center":"Tokyo","content":null}', ("T", "INFO", "Tokyo", None), False),
    ('{"time":"T","logLevel":"INFO","center":7,"content":"x"}', ("T", "INFO", "7", "x"), False),
    ('{"Time":"T","logLevel":"INFO","center":"Tokyo","content":"x"}', (None, "INFO", "Tokyo", "x"), False),
    ('{"time":"T","logLevel":"INFO","center":"A","center":"B","content":"x"}', ("T", "INFO", "B", "x"), False),
    ('  {"time":"T","logLevel":"I","center":"C","content":"x"}\n', ("T", "I", "C", "x"), True),
    ("{bad", (None, None, None, None), False),
    ("[]", (None, None, None, None), False),
    ("", (None, None, None, None), False),
    ("null", (None, None, None, None), False),
    (None, (None, None, None, None), False),
]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(MESSAGES)], "offset long, value string")


def test_lenient_decode(messages):
    got = {r.offset: (r.time, r.logLevel, r.center, r.content) for r in decode_messages(messages).collect()}
    assert got == {i: want for i, (_, want, _) in enumerate(MESSAGES)}


def test_strict_validation(messages):
    got = {r.offset: r.valid for r in validate_messages(messages).collect()}
    assert got == {i: ok for i, (_, _, ok) in enumerate(MESSAGES)}
    fields = {r.offset: r.center for r in validate_messages(messages).collect() if not r.valid}
    assert set(fields.values()) == {None}


def test_text_that_is_not_one_object_is_refused(spark):
    good = '{"time":"2024-01-01 00:00:00.000","logLevel":"INFO","center":"T","content":"x"}'
    # Made-up near misses; the first two are good.
    texts = [good, f" {good}\n", good + good, good + "}", good + " x", good + ",1", good.replace('"x"', "NaN"),
             good.replace('"', "'"), good.replace("x", "a\tb"), good[:-1] + ',"more":{"a":}}', "[" + good + "]",
             good + "]", good + "],[1", good + ",0]", good + ",0],[", good + ',"end":0}', good + ',"end":0}]']
    df = spark.createDataFrame(list(enumerate(texts)), "offset long, value string")
    assert [r.center for r in decode_messages(df).orderBy("offset").collect()] == ["T", "T"] + [None] * 15
    assert [r.valid for r in validate_messages(df).orderBy("offset").collect()] == [True, True] + [False] * 15


def test_reject_reasons_in_order(spark):
    good = '{"time":"2024-01-01 00:00:00.000","logLevel":"INFO","center":"%s","content":"x"}'
    full = good % "T"
    cases = {
        None: "null",
        "{bad": "not_json",
        # Texts made up to look almost like one JSON object.
        full + full: "not_json",
        full + " x": "not_json",
        full + "}": "not_json",
        full + "]": "not_json",
        full + ",1": "not_json",
        full + "],[1": "not_json",
        full + ",0]": "not_json",
        full + ",0],[": "not_json",
        full.replace('"', "'"): "not_json",
        full.replace('"x"', '"a\tb"'): "not_json",
        full.replace('"x"', "NaN"): "not_json",
        full[:-1] + ',"more":{"a":}}': "not_json",
        full[:-1] + ',"more":{"a":1,"a":2}}': "duplicate_key",
        " \n" + full + "\t ": None,
        "[]": "not_json",
        '{"time":"a","time":"b"}': "duplicate_key",
        '{"time":"2024-01-01 00:00:00.000","logLevel":"INFO","content":"x"}': "missing_field",
        '{"time":"2024-01-01 00:00:00.000","logLevel":"INFO","center":7,"content":"x"}': "not_string",
        '{"time":"2024-01-01 00:00:00.5","logLevel":"INFO","center":"T","content":"x"}': "bad_time",
        good % ("x" * 51): "too_long",
        good % ("x" * 50): None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.reason for r in with_reject_reason(df).collect()}
    assert got == cases


TIMES = [
    ("2024-01-01 00:00:00.123", dt.datetime(2024, 1, 1, 0, 0, 0, 123000), True),
    ("2024-02-29 23:59:59.999", dt.datetime(2024, 2, 29, 23, 59, 59, 999000), True),
    ("2024-01-01 00:00:00.5", dt.datetime(2024, 1, 1, 0, 0, 0, 500000), False),
    ("2024-01-01 00:00:00", None, False),
    ("2024-01-01 00:00:00.123456", None, False),
    ("2024-01-01T00:00:00.000", None, False),
    ("2024-02-30 00:00:00.000", None, False),
    ("2024-01-01 24:00:00.000", None, False),
    ("2024-01-01 00:00:00.000 ", None, False),
]


def test_event_time_and_archive_checks(spark):
    records = spark.createDataFrame(
        [(i, t, "INFO", "Tokyo", "x") for i, (t, _, _) in enumerate(TIMES)],
        "line_no int, time string, logLevel string, center string, content string",
    ).withColumn("file_id", F.lit(1))
    parsed = {r.line_no: r.entry_time for r in with_event_time(records).collect()}
    assert parsed == {i: want for i, (_, want, _) in enumerate(TIMES)}
    rows = {r.line_no: (r.ok, r.log_time_stamp) for r in to_archive_rows(records).collect()}
    for i, (_, want, ok) in enumerate(TIMES):
        assert rows[i] == (ok, want if ok else None)


def test_archive_name_lengths(spark):
    records = spark.createDataFrame(
        [(1, T, "L" * 50, "C" * 50, "x"), (2, T, "L" * 51, "C", "x"), (3, T, "L", "é" * 51, "y" * 5000)],
        "line_no int, time string, logLevel string, center string, content string",
    ).withColumn("file_id", F.lit(1))
    got = {r.line_no: r.ok for r in to_archive_rows(records).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_check_messages_matches_validation(spark, messages):
    checked = {r.offset: r.reason for r in check_messages(messages).collect()}
    valid = {r.offset: r.valid for r in validate_messages(messages).collect()}
    for offset, ok in valid.items():
        # Valid messages with text 'T' still fail the archive's time check.
        assert (checked[offset] in (None, "bad_time")) == ok


def test_format_lines_pad_but_never_cut(spark):
    archive = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 7, 179999), "ERROR", "Beijing", "c1"),
         (dt.datetime(2024, 1, 1), "VERYLONGLEVEL", "Kestrel Bay Harbour", "two words"),
         (None, "INFO", "Tokyo", "x")],
        "log_time_stamp timestamp_ntz, log_level string, log_center string, log_content string",
    )
    got = sorted(r.value for r in format_archive_lines(archive).collect())
    assert got == [
        "2024-01-01 00:00:00.000 VERYLONGLEVEL Kestrel Bay Harbour two words",
        "2024-01-01 00:00:07.179  ERROR   Beijing c1",
    ]
    # Parsing a formatted line with single-word fields gives the fields back.
    back = parse_lines(
        format_archive_lines(archive).withColumn("file_id", F.lit(1)).withColumn("line_no", F.lit(1))
    ).where(F.col("logLevel") == "ERROR").first()
    assert (back.time, back.logLevel, back.center, back.content) == ("2024-01-01 00:00:07.179", "ERROR", "Beijing", "c1")


def test_messages_are_parsed_once(spark, sf0001):
    """Filters on decoded columns must not repeat the parsing."""
    from logtally.plans import topic

    checked = check_messages(spark.read.parquet(f"{sf0001}/log_messages.parquet"))
    for df in (topic.message_reject_reasons(spark, sf0001), topic.topic_window_counts(spark, sf0001),
               checked.where("reason IS NULL AND log_level = 'INFO'")):
        plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("from_json(") <= 2 and plan.count("parsejson(") <= 1, plan


def test_each_field_is_decoded_once_for_its_check_and_its_value(spark):
    messages = spark.createDataFrame([], "offset long, value string")
    for checked in (check_messages(messages), validate_messages(messages)):
        plan = checked._jdf.queryExecution().analyzed().toString()
        assert plan.count("try_variant_get(") == 8  # type and text of four fields
