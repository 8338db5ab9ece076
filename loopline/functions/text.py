"""Rules for turning raw attribute text into numbers.

Raw interval attributes arrive as text.  An integer is an optional sign and
digits; a double is a plain or exponent decimal.  Blanks around the number are
allowed.  Anything else -- empty text, 'abc', 'n/a', a decimal comma, or '1.0'
for an integer -- is invalid.  The checks are regular expressions evaluated
inside the JVM, so typing never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"[ \t\r\n]*"
INT_PATTERN = rf"^{_BLANK}[+-]?[0-9]+{_BLANK}$"
DECIMAL_PATTERN = rf"^{_BLANK}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_BLANK}$"


# Spark's casts from text to numbers drop surrounding blanks themselves, so
# once a pattern has accepted the text it is cast as it is.


def int_text_ok(c: Column) -> Column:
    """True when text is a valid integer (and fits in INT); null text gives null."""
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def decimal_text_ok(c: Column) -> Column:
    """True when text is a plain or exponent decimal; null text gives null."""
    return c.rlike(DECIMAL_PATTERN)


def parse_int(c: Column) -> Column:
    """INT value of valid integer text, else null."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """DOUBLE value of valid decimal text, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_offset_micros(c: Column) -> Column:
    """Seconds text to microseconds, rounded half away from zero, exactly.

    The text is read as a DECIMAL, never a double, so '1.001' is exactly
    1,001,000 microseconds.  It is rounded once, before it becomes microseconds.
    """
    dec = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(38,24)"))
    return (F.round(dec, 6) * F.lit(1_000_000)).try_cast("long")
