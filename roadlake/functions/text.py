"""Text expressions: catalog keyword matching and city keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Null becomes empty, then lower case (catalog titles and formats)."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def keyword_match(text: str | Column, keyword: str | Column) -> Column:
    """Literal, case-sensitive substring test."""
    return F.coalesce(F.contains(_col(text), keyword if isinstance(keyword, Column) else F.lit(keyword)),
                      F.lit(False))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def city_key(city: str | Column) -> Column:
    """City as a grouping key: trimmed, Unicode NFC, lower-cased.

    Only text outside ASCII needs NFC normalisation, so only those values are
    sent through the vectorised Python helper; the rest stays on the JVM.
    """
    from pyspark.sql import SparkSession

    from roadlake.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    t = F.trim(_col(city))
    non_ascii = t.rlike(r"[^\x00-\x7F]")
    normalized = F.coalesce(_nfc(F.when(non_ascii, t)), t)
    key = F.lower(normalized)
    return F.when(F.length(t) > 0, key)
