"""Handling of the sentinel values that the crawler writes for missing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each predicate evaluates to null on null input, so filters drop nulls too.
_KNOWN_VALUE_PREDICATES = {
    "asnumber": "asnumber <> 0",
    "country": "country <> 'null'",
    "hour": "hour BETWEEN 0 AND 23",
}


def is_known(column: str) -> Column:
    """Check whether a sighting's ``asnumber``, ``country`` or ``hour`` has a valid, non-sentinel value."""
    return F.expr(_KNOWN_VALUE_PREDICATES[column])


def known_or_null(column: str) -> Column:
    """Replace unknown values in the column with null."""
    return F.when(is_known(column), F.col(column)).alias(column)
