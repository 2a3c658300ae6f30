"""Parsing of the text codes carried by the accident files.

The accident files deliver every code as text, sometimes padded with blanks,
unpadded ('1' for '01') or empty. These helpers turn them into typed values
without ever failing on bad input: a value that is not what it should be
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle categories (catv) counted as two-wheelers: moped (2) and the
# scooter and motorcycle classes 30 to 34.
TWO_WHEELER_CATEGORIES = (2, 30, 31, 32, 33, 34)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A coordinate written with a decimal comma or point, e.g. '48,85661234'.
COORDINATE_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?$"
HOUR_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_code(c: str | Column) -> Column:
    """Text code with surrounding blanks removed, read as an int.

    Null when empty, null or not an integer; '-1' stays -1 and '02' gives 2.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_two_wheeler(catv: str | Column) -> Column:
    """True when the vehicle category is a moped, scooter or motorcycle."""
    return F.coalesce(int_code(catv).isin(*TWO_WHEELER_CATEGORIES), F.lit(False))


def department_code(dep: str | Column) -> Column:
    """Department of an accident: blanks removed, '1' padded to '01'.

    Empty or null gives null; other codes are kept ('2A', '971').
    """
    t = F.trim(_col(dep))
    return (F.when(F.length(t) == 1, F.concat(F.lit("0"), t))
            .when(F.length(t) > 1, t))


def decimal_coordinate(c: str | Column, scale: int = 20) -> Column:
    """A coordinate written with a decimal comma or point, as an exact decimal.

    Returns DECIMAL(scale + 8, scale) so that grid cells are computed on the exact
    value; null when the text is not such a number.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(COORDINATE_PATTERN),
                  F.translate(t, ",", ".").try_cast(f"decimal({scale + 8},{scale})"))


def hour_of_day(hrmn: str | Column) -> Column:
    """Hour of an 'H:MM' or 'HH:MM' time within 00:00..23:59, else null."""
    t = F.trim(_col(hrmn))
    hour = F.regexp_extract(t, HOUR_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(t, HOUR_PATTERN, 2).try_cast("int")
    valid = t.rlike(HOUR_PATTERN) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, hour)
