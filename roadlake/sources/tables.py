"""Input tables of the lake, one Parquet table per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _status(spark: SparkSession, path: str):
    """(filesystem, status) of a path, through the Hadoop filesystem of its URI."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem, filesystem.getFileStatus(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files; not so for one file or a name pattern."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(hadoop_path))


def table_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files; it changes when the table is replaced."""
    filesystem, status = _status(spark, path)
    files = filesystem.listStatus(status.getPath()) if status.isDirectory() else [status]
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))
