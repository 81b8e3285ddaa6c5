"""Parsing staged text into typed values, as column expressions.

All parsers are JVM-side expressions (regex gates plus ``try_cast``) so they stay
inside whole-stage code generation.  A value that does not parse becomes null;
callers decide whether null means "reject the line" or "store null".
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits.
INT_LITERAL = r"^[+-]?[0-9]+$"
# A calendar date written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """Text with surrounding spaces removed (other whitespace is kept)."""
    return F.trim(_c(col))


def is_plain_decimal(col: Column | str) -> Column:
    """True when the text, spaces trimmed, is a plain decimal literal; false for null."""
    return F.coalesce(trimmed(col).rlike(PLAIN_DECIMAL), F.lit(False))


def plain_decimal(col: Column | str, dtype: T.DecimalType) -> Column:
    """Parse a plain decimal literal, rounding half away from zero to the type's scale.

    Exponents, currency signs, thousands commas, empty text and values that do not
    fit the type all give null.
    """
    t = trimmed(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def is_int_literal(col: Column | str) -> Column:
    """True when the text, spaces trimmed, is a sign and digits within int range."""
    return int_literal(col).isNotNull()


def int_literal(col: Column | str, dtype: T.DataType = T.IntegerType()) -> Column:
    """Parse an integer literal (sign and digits); anything else or overflow gives null."""
    t = trimmed(col)
    return F.when(t.rlike(INT_LITERAL), t.try_cast(dtype))


def iso_date(col: Column | str) -> Column:
    """Parse a real yyyy-MM-dd date (spaces trimmed); anything else gives null."""
    t = trimmed(col)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def yn_flag(col: Column | str) -> Column:
    """A Y/N flag: true exactly when the text, upper-cased and right-trimmed, is Y."""
    return F.coalesce(F.upper(F.rtrim(_c(col))) == F.lit("Y"), F.lit(False))


def natural_key(col: Column | str) -> Column:
    """Natural keys compare upper-cased with trailing spaces removed."""
    return F.upper(F.rtrim(_c(col)))


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", epoch, _c(col))


def time_literal(moment: datetime) -> Column:
    """A zone-less timestamp constant, the same in every process and session time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast(T.TimestampNTZType())
