"""Text rendering and word splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.schemas import CENTER_WIDTH, LEVEL_WIDTH, LINE_TIME_FORMAT

# Words: maximal runs of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def right_align(text: Column, width: int) -> Column:
    """Pad on the left with spaces to ``width`` code points; never truncate."""
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def format_line(ts: Column, level: Column, center: Column, content: Column) -> Column:
    """The generator's line layout: time, level to 6, center to 9, content."""
    return F.concat_ws(
        " ",
        F.date_format(ts, LINE_TIME_FORMAT),
        right_align(level, LEVEL_WIDTH),
        right_align(center, CENTER_WIDTH),
        content,
    )


def words(text: Column) -> Column:
    """Lower-cased words of a text, in order (Unicode letter and digit runs).

    Words are found first and lower-cased afterwards, since lower-casing can
    add combining marks that would otherwise split a word.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def escape_breaks(text: str) -> Column:
    """The column ``text`` on one line: ``\\n`` and ``\\r`` for line breaks, two backslashes for one."""
    one = F.replace(F.col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(one, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def restore_breaks(text: str) -> Column:
    """The text that :func:`escape_breaks` was given."""
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")
