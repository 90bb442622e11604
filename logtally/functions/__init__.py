"""Column expressions used by the operators.

All are Spark SQL built-ins composed into larger expressions, so they run
inside whole-stage code generation on the executors; none is a Python UDF.
"""

from logtally.functions.json import (
    is_json,
    reject_reason,
    strict_record,
)
from logtally.functions.text import format_line, words
from logtally.functions.times import archive_time, event_time
from logtally.functions.tokens import token_count, tokens

__all__ = [
    "archive_time",
    "event_time",
    "format_line",
    "is_json",
    "reject_reason",
    "strict_record",
    "token_count",
    "tokens",
    "words",
]
