"""Strict, null-on-failure parsers for raw transaction and log text.

Every function maps ``Column -> Column`` with built-in expressions only, so the
work stays inside the JVM and whole-stage code generation. Values that do not
follow the declared shape become NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for landed CSV text (after trimming surrounding spaces).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Date, optional space-or-T time with up to 6 fraction digits, optional zone
# suffix (Z or +-HH:MM) that is ignored so the wall-clock time is kept.
LANDED_TS_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# Log timestamps are accepted only as whole-second UTC text with a literal Z.
LOG_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

AMOUNT_TYPE = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only ' ')."""
    return F.trim(_col(c))


def parse_int64(c: Column | str) -> Column:
    """Optional sign and digits within signed 64 bits, else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_amount(c: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """Plain decimal numeral rounded half away from zero to the type's scale.

    Exponents, commas, NaN and values whose rounded magnitude overflows the
    type give NULL. ``1.005`` becomes ``1.01``.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def parse_landed_ts(c: Column | str) -> Column:
    """Landed CSV time text to ``timestamp_ntz``; a date alone is midnight.

    A trailing ``Z`` or ``+-HH:MM`` is dropped without shifting the clock, and
    impossible dates or times (February 30th, hour 25) give NULL.
    """
    t = trim_spaces(c)
    day = F.regexp_extract(t, LANDED_TS_TEXT, 1)
    clock = F.regexp_extract(t, LANDED_TS_TEXT, 2)
    text = F.when(clock == "", day).otherwise(F.concat(day, F.lit(" "), clock))
    return F.when(t.rlike(LANDED_TS_TEXT), text.try_cast("timestamp_ntz"))


def parse_log_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` to ``timestamp_ntz``; any other text is NULL."""
    t = _col(c)
    return F.when(t.rlike(LOG_TS_TEXT), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def to_day(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(c))


def floor_hour(c: Column | str) -> Column:
    """Floor a zone-less timestamp to its clock hour, keeping it zone-less."""
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")


def file_date(file_name: Column | str) -> Column:
    """The ``dt=YYYY-MM-DD`` day encoded in a landed batch path."""
    return F.regexp_extract(_col(file_name), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def round_ratio(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """``num / den`` of two integers, rounded half away from zero, exactly.

    The quotient of two ``decimal(20,0)`` values carries 18 fraction digits,
    which is far more than any denominator below 10^15 needs for the single
    final rounding to equal rounding of the true ratio. NULL when ``den`` is
    zero or NULL.
    """
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def safe_share(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
