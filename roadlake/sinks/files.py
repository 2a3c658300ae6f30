"""File sinks of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV dialect of the extracts: comma, LF line ends, quotes only where needed
# (doubled inside), blanks kept, null as an empty field, empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "emptyValue": '""',
    "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_single_json(df: DataFrame, path: str) -> None:
    """Replace a folder with one JSON Lines part file, keeping the row order.

    Only for small, already aggregated results (the department report): all
    rows pass through one writer task. Null fields are left out.
    """
    df.coalesce(1).write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a headed, comma-separated CSV extract."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract written by ``write_csv`` back with the same rules.

    ``nullValue`` is passed unset so that only an unquoted empty field reads
    as null, while a quoted empty field reads as the empty string.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).options(nullValue=None).csv(path)
