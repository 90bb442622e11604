"""JSON decoding of record messages.

Two decoders exist because the two consumers of the records topic disagree
on bad input. The totals job decodes leniently: anything it cannot read gives
nulls. The archiver decodes strictly: one JSON object, no repeated member
names, and all four record fields present as JSON strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.times import ARCHIVE_TIME_SHAPE
from logtally.schemas import ARCHIVE_MAX_CHARS, LINE_TIME_FORMAT, RECORD, RECORD_FIELDS

# Only what the JSON standard allows; what cannot be read gives nulls.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _in_object(value: Column, kind: str) -> Column:
    """The text as the member ``value`` of an object that has ``"end": 0`` after it."""
    return F.from_json(F.concat(F.lit('{"value":'), value, F.lit(',"end":0}')), f"{kind}end int", JSON_OPTIONS)


def _alone_in_array(value: Column) -> Column:
    """True when an array that goes on with 0 after the text has just these two elements."""
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(",0]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(F.slice(parts, 2, 2) == F.array(F.lit("0")), F.lit(False))


def is_json(value: Column) -> Column:
    """True when the whole text is exactly one JSON value, white space around it aside.

    Parsers stop at the end of the first value they find, so text after it must be found in
    another way: it has to make sense both in an array and in an object. Nothing does but white
    space. A bracket cannot close the object, a brace cannot close the array, and after a
    comma the object needs a name, which the array does not allow.
    """
    return _alone_in_array(value) & F.coalesce(_in_object(value, "")["end"] == 0, F.lit(False))


def lenient_parts(value: Column) -> Column:
    """What :func:`lenient_field` reads: the text's record, and whether the text is one JSON value."""
    record = ", ".join(f"{field.name}: string" for field in RECORD)
    return F.struct(_alone_in_array(value).alias("alone"), _in_object(value, f"value struct<{record}>, ").alias("object"))


def lenient_field(parts: Column, name: str) -> Column:
    """The record field ``name`` of a message.

    Member names match case-sensitively, a repeated member keeps its last
    value, numbers and objects become their JSON text, and missing members,
    JSON nulls, malformed text and non-objects give null.
    """
    return F.when(parts["alone"] & (parts["object"]["end"] == 0), parts["object"]["value"][name])


def _field(variant: Column, name: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", "variant")


def _is_string(field: Column) -> Column:
    # Null-safe: a missing member gives SQL NULL, which must count as false.
    return F.schema_of_variant(field).eqNullSafe(F.lit("STRING"))


def strict_record(variant: Column) -> Column:
    """Strict decode into ``struct<valid, time, logLevel, center, content>``.

    ``variant`` is the message's JSON value, null for other text and for repeated member
    names. ``valid`` is true when it
    is an object whose members ``time``, ``logLevel``, ``center`` and
    ``content`` are all JSON strings. The four fields are set only when valid.
    """
    valid = F.lit(True)
    for name in RECORD_FIELDS:
        valid = valid & _is_string(_field(variant, name))
    texts = [F.try_variant_get(variant, f"$.{name}", "string").alias(name) for name in RECORD_FIELDS]
    nulls = [F.lit(None).cast("string").alias(name) for name in RECORD_FIELDS]
    # One CASE around the whole record, so that ``valid`` is computed once and not for each field.
    return F.when(valid, F.struct(F.lit(True).alias("valid"), *texts)).otherwise(
        F.struct(F.lit(False).alias("valid"), *nulls)
    )


def record_fault(time: Column, level: Column, center: Column) -> Column:
    """The first archive check that a decoded record fails: ``bad_time``, ``too_long`` or null.

    The time text must have the archive's exact form, the names at most 50 code points.
    """
    valid = time.rlike(ARCHIVE_TIME_SHAPE) & F.try_to_timestamp(time, F.lit(LINE_TIME_FORMAT)).isNotNull()
    short = (F.length(level) <= ARCHIVE_MAX_CHARS) & (F.length(center) <= ARCHIVE_MAX_CHARS)
    return F.when(~F.coalesce(valid, F.lit(False)), F.lit("bad_time")).when(
        ~F.coalesce(short, F.lit(False)), F.lit("too_long")
    )


def reject_reason(value: Column, record: Column, keys: Column, variant: Column) -> Column:
    """The archiver's first failed check for a message, or null when it passes.

    Checks in order: ``null``, ``not_json``, ``duplicate_key``,
    ``missing_field``, ``not_string``, ``bad_time``, ``too_long``.

    ``record`` is the message's :func:`strict_record`. A valid one has passed all checks but the
    last two, so the other arguments are read only for the rest. ``keys`` are the member names of the
    message's object, null when it is not one JSON object, and ``variant`` is its JSON value, which is
    null when a name is repeated at any depth. They come from an earlier
    projection: a CASE expression does not share subexpressions between its
    branches (see :func:`logtally.operators.records.with_reject_reason`).
    """
    present = F.lit(True)
    for name in RECORD_FIELDS:
        present = present & F.array_contains(keys, F.lit(name))
    return (
        F.when(record["valid"], record_fault(record["time"], record["logLevel"], record["center"]))
        .when(value.isNull(), F.lit("null"))
        .when(keys.isNull(), F.lit("not_json"))
        .when(variant.isNull(), F.lit("duplicate_key"))
        .when(~present, F.lit("missing_field"))
        .otherwise(F.lit("not_string"))
    )
