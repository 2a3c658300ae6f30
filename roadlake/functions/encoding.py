"""Timestamps, snapshot labels and JSON encoding of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_label(date: str | Column) -> Column:
    """A run date as its snapshot folder name, ``yyyy-MM-dd``."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def epoch_seconds(ts: str | Column) -> Column:
    """A timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(_col(ts).cast("timestamp")) / 1e6


def from_epoch_seconds(secs: str | Column) -> Column:
    """Fractional epoch seconds as a timestamp, rounded to the microsecond."""
    return F.timestamp_micros(F.round(_col(secs).cast("decimal(38,9)") * 1000000).cast("long"))


def json_encode(*cols: str | Column) -> Column:
    """A record of the given columns as UTF-8 JSON bytes (null fields omitted)."""
    return F.encode(F.to_json(F.struct(*[_col(c) for c in cols])), "UTF-8")
