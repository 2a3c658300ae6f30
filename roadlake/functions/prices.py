"""Fuel price feed expressions: departments, prices and update times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain price: digits with an optional point and fraction ('1.859', '0', '1859').
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department_from_postcode(cp: str | Column) -> Column:
    """First two characters of the postcode as given ('20' Corsica, '97' overseas)."""
    return F.substring(_col(cp), 1, 2)


def has_valid_postcode(cp: str | Column) -> Column:
    return F.coalesce(F.length(_col(cp)) >= 2, F.lit(False))


def price_text(valeur: str | Column) -> Column:
    return F.trim(_col(valeur))


def is_price(valeur: str | Column) -> Column:
    return F.coalesce(price_text(valeur).rlike(PRICE_PATTERN), F.lit(False))


def parse_price(valeur: str | Column, strict: bool = False) -> Column:
    """Parse a price in euros per litre; no rescaling, no decimal comma.

    Lenient mode gives null for text that is not a plain number; strict mode
    fails the job on such text.
    """
    t = price_text(valeur)
    if strict:
        return (F.when(t.rlike(PRICE_PATTERN), t.cast("double"))
                .otherwise(F.raise_error(F.concat(F.lit("unparsable fuel price: "), t))))
    return F.when(t.rlike(PRICE_PATTERN), t.cast("double"))


def parse_update_time(maj: str | Column) -> Column:
    """Update time 'yyyy-MM-dd HH:mm:ss' or with 'T', as a UTC timestamp."""
    c = _col(maj)
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def round_price(c: str | Column, digits: int = 3) -> Column:
    """Round half up, as published in the report."""
    return F.round(_col(c), digits).cast("double")
