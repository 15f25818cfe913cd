"""Column helpers for normalizing text and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes plain spaces only.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def upper_code(text: Column | str) -> Column:
    """Trim and uppercase a code. Used for services, event types, states and countries."""
    return F.upper(trimmed(text))


def lower_code(text: Column | str) -> Column:
    """Trim and lowercase a code. Used for statuses, regions, types, tiers and email addresses."""
    return F.lower(trimmed(text))


def extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic surrogate key: the MD5 of one ID, or of several IDs as a JSON array.

    JSON encoding distinguishes nulls from empty strings and avoids delimiter collisions.
    """
    return F.md5(columns[0] if len(columns) == 1 else F.to_json(F.array(*columns)))
