"""Operators over the extracted ``sensors(id, location, value)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sensor_location_stats(sensors: DataFrame) -> DataFrame:
    """Readings per trimmed location (null is its own group)."""
    return sensors.groupBy(F.trim("location").alias("location")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"))


def dedupe_sensor_reruns(sensors: DataFrame) -> DataFrame:
    """One row per distinct (location, value): smallest id and number of copies.

    Grouping keys compare null equal to null, as the dedupe needs.
    """
    return sensors.groupBy("location", "value").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", "location", "value", "copies")


def rows_after_mark(sensors: DataFrame, last_id: int = 0) -> DataFrame:
    """Rows added since the high-water mark (serial id strictly greater)."""
    return sensors.where(F.col("id") > F.lit(last_id)).select("id", "location", "value")
