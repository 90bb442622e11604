"""Whitespace tokenizing of log lines.

A token is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return: exactly Java's ``\\S`` class.
Leading and trailing white space therefore yields no empty token, and other
Unicode spaces (such as no-break space) stay inside tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\S+"


def tokens(line: Column) -> Column:
    """``array<string>`` of the line's tokens, in order."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column) -> Column:
    """Number of tokens in the line (0 for a blank line)."""
    return F.size(tokens(line))
