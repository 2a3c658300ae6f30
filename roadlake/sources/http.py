"""Fetching remote files on executors with a pluggable opener."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def urllib_opener(url: str, timeout: float = 120.0) -> tuple[int, bytes]:
    """Default opener: HTTP(S) and file:// URLs through urllib."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return getattr(resp, "status", 200) or 200, resp.read()


def _fetcher(opener: Callable[[str], tuple[int, bytes]]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One file at a time leaves the worker, so a task never holds more than one.
        for url in (url for pdf in batches for url in pdf["url"]):
            try:
                status, data = opener(url)
                row = (url, int(status), data if status == 200 else None, None if status == 200 else f"HTTP {status}")
            except Exception as exc:  # one failed file does not stop the others
                row = (url, getattr(exc, "code", None), None, f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame([row], columns=["url", "status", "content", "error"])
    return fetch


def fetch_urls(urls: DataFrame, opener: Callable[[str], tuple[int, bytes]] = urllib_opener,
               parallelism: int | None = None) -> DataFrame:
    """Fetch each URL of a ``url`` column on the executors.

    Returns ``(url, status, content, error)``; a non-200 reply or an error
    gives a row with null content instead of failing the job.
    """
    from roadlake.session import ship_package
    ship_package(urls.sparkSession)
    src = urls.select("url")
    if parallelism:
        src = src.repartition(parallelism)
    return src.mapInPandas(_fetcher(opener), FETCH_SCHEMA)
