"""Splitting, strict numeric parsing and escaping for tab-separated fields."""

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\t"

# Casts alone are too lenient: they accept padded ids, "NaN", "1d" and hexadecimal numbers.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Field and line delimiters, plus the byte order mark, which line readers strip.
_UNSAFE_CHARS = "\t\n\r\ufeff"
# Matches a literal percent sign that could be misread as starting the escape sequence for an unsafe character or "%".
_AMBIGUOUS_PERCENT_PATTERN = "%(?=09|0A|0D|EF|25)"


def split_leading_fields(line: Column, num_fields: int) -> Column:
    """Split a line into an array of its first ``num_fields`` fields, followed by any unsplit remainder."""
    return F.split(line, SEPARATOR, num_fields + 1)


def parse_id(field: Column) -> Column:
    """Parse an optional sign and digits as a 64-bit integer. Return null for any other format or on overflow."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_weight(field: Column) -> Column:
    """Parse the field as a finite double, or return null. An exponent and surrounding spaces are allowed."""
    number = field.try_cast("double")
    return F.when(
        field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def escape(text: Column) -> Column:
    """Percent-encode characters that are unsafe in a field. Ordinary ids are unchanged."""
    escaped = F.regexp_replace(text, _AMBIGUOUS_PERCENT_PATTERN, quote("%"))
    for character in _UNSAFE_CHARS:
        escaped = F.replace(escaped, F.lit(character), F.lit(quote(character)))
    return F.when(text.rlike(rf"\A[^%{_UNSAFE_CHARS}]*+\z"), text).otherwise(escaped)


def unescape(field: Column) -> Column:
    """Decode a field encoded by :func:`escape`."""
    text = field
    for character in f"{_UNSAFE_CHARS}%":
        text = F.replace(text, F.lit(quote(character)), F.lit(character))
    return F.when(field.contains("%"), text).otherwise(field)
