"""Intermediate tables in the shared work folder, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.session import new_run_dir


#: Parquet writers look at the size of a page every 100 rows at first, too late for rows of a megabyte.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1",
              "parquet.enable.dictionary": "false"}


def written(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps reuse the rows instead of computing them again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_apart(df: DataFrame, name: str) -> DataFrame:
    """``written``, read back in a session of its own.

    Estimators ship their session to the executors, which fails in one that
    has counted rows with an ``Observation``.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.newSession().read.schema(df.schema).parquet(path)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text leaves the remainder ``fold``; a null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones in every run: those whose hashed key is smallest."""
    return df.orderBy(F.xxhash64(F.col(key).cast("string")), F.col(key)).limit(rows)
