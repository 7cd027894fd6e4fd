"""Column expressions that turn landed text into typed values.

All parsing is strict and never raises: text that does not match the accepted
form gives null.  A regular expression decides the form and ``try_cast`` does the
conversion, so impossible dates (month 13, 30 February) also give null.  Every
expression is a Spark built-in and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` ends a text for good, where ``$`` would allow a final line break.

# Text that begins with a date; a bare time would be read as a time of today.
DATED_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}"

# Zone-less date-time: YYYY-MM-DD, 'T' or one space, HH:MM:SS, optional fraction (<= 6 digits).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Decimal number with optional sign and exponent, or infinity spelled 'inf' or
# 'infinity' in any case (optional sign).  NaN is deliberately not accepted.
MEASURE_TEXT = (r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                r"|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\z")

# Characters a decimal number may contain.
DECIMAL_CHARS = "0123456789.eE+-"

# Infinity spellings accepted for measures (compared in lower case).
INFINITY_WORDS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]

# Integer text: optional sign, then ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Reading-time text -> TIMESTAMP_NTZ, or null when the text is not that form."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_measure(c: Column | str) -> Column:
    """Measure text -> DOUBLE; NaN, junk and null give null, 'inf' gives infinity.

    Accepts exactly the texts matching ``MEASURE_TEXT``, without running a
    regular expression: text made only of digits, '.', 'e', 'E', '+' and '-'
    that ``try_cast`` reads as a number has that form (white space, type
    suffixes, hexadecimal and NaN all contain other characters), and the
    infinity spellings are compared directly.
    """
    c = _col(c)
    decimal_chars_only = F.translate(c, DECIMAL_CHARS, "") == F.lit("")
    infinity = F.lower(c).isin(INFINITY_WORDS)
    return F.when((decimal_chars_only & (F.length(c) > 0)) | infinity, c.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Integer text (sign and ASCII digits only) -> INT, null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def normalise_status(c: Column | str) -> Column:
    """Trim spaces at both ends, then upper-case; null stays null."""
    return F.upper(F.trim(_col(c)))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_double(c: Column | str) -> Column:
    """Any value to DOUBLE; unparseable text gives null and NaN gives null."""
    return nan_to_null(_col(c).try_cast("double"))
