"""JSON text helpers built from Spark's own JSON reader.

Spark's JSON reader re-prints bare numbers when it reads them as text
(``0.00002028`` comes back as ``2.028E-5``), and it ignores text after the
first JSON value.  The feed needs numbers kept as written and trailing text
rejected, so values are first quoted and then parsed inside a wrapper that
ends with a sentinel field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One match per bare JSON number outside string literals.  ``\G`` keeps every
# match glued to the end of the previous one, so scanning never restarts in
# the middle of a string; the possessive quantifiers keep long strings from
# backtracking.  The number grammar is JSON's, and a number in the place of an
# object's key stays as it is, so quoting never turns invalid text into valid
# text (``01`` becomes ``"0""1"``, ``{1:2}`` stays invalid).
BARE_NUMBER = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![ \t\n\r]*:)"
)

# Field added after the value; it is only read back when the value before it
# was exactly one complete JSON value.
END_MARK = "~tickstream-end-of-value~"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

JSON_SPACE = "[ \\t\\n\\r]*"


def quote_bare_numbers(text: Column) -> Column:
    """Turn every bare JSON number into a JSON string holding its literal text."""
    return F.regexp_replace(text, BARE_NUMBER, '$1"$2"')


def parse_single_value(text: Column, value_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``value_type``.

    Returns ``struct<v: value_type, end: string>``: ``end`` equals
    :data:`END_MARK` only when the text is one complete JSON value with
    nothing but whitespace around it; ``v`` is NULL when the value does not
    fit ``value_type``.
    """
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(f',"end":"{END_MARK}"}}'))
    return F.from_json(wrapped, f"struct<v: {value_type}, end: string>", STRICT_JSON)


def is_single_value(parsed: Column) -> Column:
    return F.coalesce(parsed["end"] == F.lit(END_MARK), F.lit(False))


def first_char(text: Column) -> Column:
    """First character after JSON whitespace: tells a value's kind once it is known to be valid."""
    return F.regexp_extract(text, f"^{JSON_SPACE}(.)", 1)


def is_exactly(text: Column, literal_regex: str) -> Column:
    return F.coalesce(text.rlike(f"^{JSON_SPACE}{literal_regex}{JSON_SPACE}$"), F.lit(False))
