"""Keyed merges (upserts) of a source into a target table.

Without a transactional table format, a merge produces the new full table:
target rows whose key is absent from the source, plus the source rows. It is
written beside the old version and takes its place only when complete, so a
merge that stops half-way loses nothing. Both merges here are idempotent:
merging the same source again leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deterministically keep one whole row per key (the greatest row)."""
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*rest)
    return df.groupBy(*keys).agg(F.max_by(row, row).alias("r")).select(*keys, "r.*")


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Update keys present in both, insert new keys, keep target-only keys."""
    src = one_row_per_key(source, keys)
    if target is None:
        return src
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src)


def latest_wins(target: DataFrame | None, source: DataFrame, keys: list[str],
                order: list) -> DataFrame:
    """Per key keep the row with the greatest ``order`` struct, target or source."""
    rows = source if target is None else target.unionByName(source)
    rest = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("r"))
            .select(*keys, "r.*"))


def _hadoop(spark: SparkSession, path: str):
    """(filesystem, path) of a URI through Hadoop."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the Hadoop filesystem of its URI."""
    filesystem, hadoop_path = _hadoop(spark, path)
    return bool(filesystem.exists(hadoop_path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet (first merge).

    If a merge stopped between setting the old version aside and putting the
    new one in place, the old version comes back first.
    """
    aside = f"{path}.previous"
    if not path_exists(spark, path) and path_exists(spark, aside):
        _rename(spark, aside, path)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _rename(spark: SparkSession, old: str, new: str) -> None:
    filesystem, source = _hadoop(spark, old)
    if not filesystem.rename(source, _hadoop(spark, new)[1]):
        raise OSError(f"cannot rename {old} to {new}")


def replace_table(merged: DataFrame, path: str) -> None:
    """Write the merged rows beside the table, then switch to them by renaming.

    The old version stays complete until the new one is. The version before
    it is kept as ``<path>.previous`` and moves to a name of its own at the
    next switch; removing old versions is left to the table's owner.
    """
    spark = merged.sparkSession
    new, aside = f"{path}.next-{uuid.uuid4().hex[:12]}", f"{path}.previous"
    merged.write.parquet(new)
    if path_exists(spark, path):
        if path_exists(spark, aside):
            _rename(spark, aside, f"{path}.old-{uuid.uuid4().hex[:12]}")
        _rename(spark, path, aside)
    _rename(spark, new, path)
