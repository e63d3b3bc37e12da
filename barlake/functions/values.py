"""Lenient parsing of text fields and time-unit handling.

Archive CSV fields arrive as text. A value that does not parse becomes NULL and
the row stays, so one bad cell never drops a bar or a trade.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for numeric text: an integer, and a decimal with optional sign,
# fraction and exponent. Words such as 'NaN' or 'inf' are not numbers here.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Epoch values below 10^15 are milliseconds; at or above, microseconds.
MICROS_THRESHOLD = 10**15
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MILLIS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around numeric text: space, tab, LF, CR, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def stripped(c: str | Column) -> Column:
    """Text with leading and trailing white space (including CR) removed."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def integer_of_stripped(c: str | Column) -> Column:
    """Like ``integer_or_null`` for text that is already stripped."""
    t = col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def decimal_of_stripped(c: str | Column) -> Column:
    """Like ``decimal_or_null`` for text that is already stripped."""
    t = col(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def strip_columns(df, names) -> "DataFrame":
    """Strip the named text columns in their own projection, so each value is
    trimmed once however many expressions read it afterwards."""
    return df.withColumns({n: stripped(n) for n in names})


def is_integer_text(c: str | Column) -> Column:
    """True when the trimmed text is an integer literal; NULL text gives false."""
    return F.coalesce(stripped(c).rlike(INTEGER_PATTERN), F.lit(False))


def integer_or_null(c: str | Column) -> Column:
    """The trimmed text as a long, or NULL when it is not an integer that fits."""
    t = stripped(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_decimal_text(c: str | Column) -> Column:
    return F.coalesce(stripped(c).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(c: str | Column) -> Column:
    """The trimmed decimal text as a double, or NULL when it does not parse."""
    t = stripped(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_micros(ts: str | Column) -> Column:
    """Epoch time in µs, deciding the unit per value: below 10^15 it is ms."""
    t = col(ts)
    return F.when(t < F.lit(MICROS_THRESHOLD), F.try_multiply(t, F.lit(1000))).otherwise(t)


def utc_day_of_micros(us: str | Column) -> Column:
    """The UTC calendar day of an epoch-µs value, independent of the session zone."""
    t = col(us)
    days = ((t - F.pmod(t, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_of_millis(ms: str | Column) -> Column:
    t = col(ms)
    days = ((t - F.pmod(t, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start_millis(day: str | Column) -> Column:
    """Epoch ms of 00:00 UTC of a date."""
    return F.unix_date(col(day)).cast("bigint") * F.lit(MILLIS_PER_DAY)


def day_start_micros(day: str | Column) -> Column:
    return F.unix_date(col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)


def maker_flag(c: str | Column) -> Column:
    """Buyer-maker flag as 1/0: 'true'/'false' in any case, else the text as an
    integer, else NULL."""
    t = col(c)
    low = F.lower(t)
    return (
        F.when(low == "true", F.lit(1).cast("bigint"))
        .when(low == "false", F.lit(0).cast("bigint"))
        .otherwise(F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")))
    )


def taker_side(maker: str | Column) -> Column:
    """The taker's side: a buyer-maker trade was a taker sell."""
    m = col(maker)
    return F.when(m == 1, F.lit("sell")).when(m == 0, F.lit("buy"))


def is_nan_or_null(c: str | Column) -> Column:
    x = col(c)
    return x.isNull() | F.isnan(x)


def usable(c: str | Column) -> Column:
    """Neither NULL nor NaN."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)
