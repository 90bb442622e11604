"""Strict validation and reject reasons against a plain-Python restatement."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from logtally.plans import topic
from logtally.sources.tables import read_table

FIELDS = ("time", "logLevel", "center", "content")
TIME_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}")


class Duplicate(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate
    return dict(pairs)


def _parse(value):
    """(kind, object): kind is 'ok', 'not_json' or 'duplicate_key'."""
    try:
        first = json.loads(value, object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        return "not_json", None
    if not isinstance(first, dict):
        return "not_json", None
    try:
        json.loads(value, object_pairs_hook=_no_duplicates)
    except Duplicate:
        return "duplicate_key", None
    return "ok", first


def _valid_time(text: str) -> bool:
    if not TIME_SHAPE.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return False
    return True


def reason(value):
    if value is None:
        return "null"
    kind, obj = _parse(value)
    if kind != "ok":
        return kind
    if any(f not in obj for f in FIELDS):
        return "missing_field"
    if any(not isinstance(obj[f], str) for f in FIELDS):
        return "not_string"
    if not _valid_time(obj["time"]):
        return "bad_time"
    if len(obj["logLevel"]) > 50 or len(obj["center"]) > 50:
        return "too_long"
    return None


def valid(value) -> bool:
    if value is None:
        return False
    kind, obj = _parse(value)
    return kind == "ok" and all(isinstance(obj.get(f), str) for f in FIELDS)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_reject_reasons_and_validation(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    messages = read_table(spark, folder, "log_messages").select("offset", "value").collect()
    want_reasons = Counter(r for r in (reason(m.value) for m in messages) if r is not None)
    got_reasons = Counter({r.reason: r.messages for r in topic.message_reject_reasons(spark, folder).collect()})
    assert got_reasons == want_reasons

    want_valid = {m.offset: valid(m.value) for m in messages}
    got_valid = {r.offset: r.valid for r in topic.validate_log_json(spark, folder).collect()}
    assert got_valid == want_valid

    archived = {r.offset for r in topic.archive_log_records(spark, folder).collect()}
    assert archived == {m.offset for m in messages if reason(m.value) is None}
