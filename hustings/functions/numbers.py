"""Expressions for ratios, rounding and numeric parsing. Undefined results are null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions import ColumnOrName
from hustings.functions.text import trim

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Census files use a space or a no-break space as the thousands separator.
_THOUSANDS_SEPARATORS = " \xa0"


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places using half-even rounding.

    Rounds the binary floating-point value to match the published figures. ``bround`` uses the
    decimal string representation instead, so it resolves a few ties differently.
    """
    return F.rint(value * 100) / 100


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(part, whole) * 100


def per_thousand(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the rate of ``part`` per 1,000 of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(part, whole) * 1000


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for an empty or all-null group."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Aggregate each column with :func:`total`, keeping its original name."""
    return [total(name).alias(name) for name in columns]


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite number such as '12.7' or '1e3' as a double; return null for anything else."""
    trimmed = trim(text)
    return F.when(
        trimmed.rlike(_DECIMAL_NUMBER), finite_or_null(trimmed.try_cast("double"))
    )


def parse_head_count(text: ColumnOrName) -> Column:
    """Strip thousands separators, as in '4 203', then parse with :func:`parse_whole`."""
    return parse_whole(F.translate(text, _THOUSANDS_SEPARATORS, ""))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a number as a bigint, truncating any fraction; null on invalid input or overflow."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    truncated = F.when(F.abs(number) < 2.0**63, number.try_cast("bigint"))
    return F.when(
        trimmed.rlike(_DECIMAL_NUMBER),
        F.coalesce(trimmed.try_cast("bigint"), truncated),
    )
