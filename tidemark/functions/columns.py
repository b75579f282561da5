"""Column expressions used across operators.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MILLIS = (2**63 - 1) // 1000  # timestamps count microseconds in a long


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_from_millis(c: str | Column) -> Column:
    """Epoch milliseconds (any integral or decimal type) to a timestamp; null stays null, and a
    value beyond the range of timestamps gives null.

    Values written in seconds by mistake simply land in 1970."""
    millis = col_of(c).try_cast("bigint")
    return F.timestamp_millis(F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), millis))


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(col_of(c))


def time_bucket(c: str | Column, width_us: int) -> Column:
    """Epoch-aligned bucket number of a timestamp, for splitting hot keys by time."""
    return F.floor(epoch_micros(c) / F.lit(width_us)).cast("bigint")


def plus_micros(c: str | Column, micros: int) -> Column:
    return F.timestamp_micros(epoch_micros(c) + F.lit(micros))


def java_split_tokens(c: str | Column) -> Column:
    """Split on the single space U+0020 like ``String.split(" ")``.

    Leading and inner empty tokens are kept and trailing empty tokens dropped: an empty line
    gives one empty token and a line of only spaces gives none."""
    line = col_of(c)
    rtrimmed = F.rtrim(line)  # removes U+0020 only
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(rtrimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(rtrimmed, " ", -1))
    )


# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else null (no spaces, no suffixes)."""
    s = col_of(c)
    return F.when(s.rlike(DECIMAL_NUMBER_PATTERN), s.try_cast("double"))


def clamp_to_int(c: Column) -> Column:
    """Truncate a double toward zero into an int, saturating at the int bounds."""
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("int"))
        .when(c >= F.lit(2147483647.0), F.lit(2147483647))
        .when(c <= F.lit(-2147483648.0), F.lit(-2147483648))
        .otherwise(c.cast("int"))
    )


def concat_in_order(items: Column, value_field: str) -> Column:
    """Join the ``value_field`` strings of an array of structs, sorted by the struct's leading
    fields, with no separator; null values contribute nothing."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[value_field]), "")


_UNIT_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000,
}


def duration_us(text: str) -> int:
    """'10 seconds', '150 milliseconds', '1 hour' ... in microseconds."""
    amount, unit = text.split()
    return int(amount) * _UNIT_US[unit.rstrip("s")]
