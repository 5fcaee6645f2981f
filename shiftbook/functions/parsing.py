"""Lenient, row-by-row parsing of the text fields of an attendance record.

Every function returns a Column built from JVM-side expressions, so parsing stays
inside whole-stage code generation and never throws on bad text (ANSI mode safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall time: yyyy-MM-dd, a blank or T, HH:mm:ss, an optional fraction and an optional
# +HH:MM / -HH:MM offset, with outer blanks allowed. The offset is ignored on purpose:
# clock texts are local wall time.
WALL_TIME_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)([+-][0-9]{2}:[0-9]{2})?\s*$"

# A plain decimal number with an optional sign: no exponent, no NaN, no infinity, no unit.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: str | Column) -> Column:
    """Parse a clock text to TIMESTAMP_NTZ, or null when it is not in the accepted form."""
    # Without a match the extracted text is empty, which is no timestamp.
    return F.regexp_extract(_col(text), WALL_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def is_plain_number(text: str | Column) -> Column:
    """True when the trimmed text is a finite plain decimal number."""
    return F.trim(_col(text)).rlike(PLAIN_NUMBER_PATTERN)


def minutes_text_to_ms(text: str | Column) -> Column:
    """Supplied minutes as whole milliseconds (rounded), or null when not a plain number."""
    trimmed = F.trim(_col(text))
    as_decimal = trimmed.try_cast("decimal(38,9)")
    ms = F.round(F.try_multiply(as_decimal, F.lit(MS_PER_MINUTE)), 0).try_cast("bigint")
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), ms)


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """end - start in milliseconds, fraction dropped (truncated toward zero)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    # `%` keeps the sign of the dividend, so this truncates toward zero exactly.
    return ((micros - micros % 1000) / 1000).cast("bigint")


def minute_of_day(ts: str | Column) -> Column:
    """hour * 60 + minute of a timestamp, seconds dropped."""
    t = _col(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")
