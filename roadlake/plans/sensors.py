"""Jobs over the extracted ``sensors`` database table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import sensors as ops
from roadlake.sources.tables import read_table


def sensor_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, nulls, min, max and mean value per trimmed location."""
    return ops.sensor_location_stats(read_table(spark, tables_dir, "sensors"))


SENSOR_LOCATION_STATS_SQL = """
SELECT trim(location) AS location, count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM sensors GROUP BY 1
"""


def dedupe_sensor_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct reading with the smallest id and its number of copies."""
    return ops.dedupe_sensor_reruns(read_table(spark, tables_dir, "sensors"))


DEDUPE_SENSOR_RERUNS_SQL = """
SELECT min(id) AS id, location, value, count(*) AS copies FROM sensors GROUP BY location, value
"""


def sensors_incremental_extract(spark: SparkSession, tables_dir: str, last_id: int = 0) -> DataFrame:
    """Rows added since the high-water mark (the first run takes every row)."""
    return ops.rows_after_mark(read_table(spark, tables_dir, "sensors"), last_id)


SENSORS_INCREMENTAL_EXTRACT_SQL = "SELECT id, location, value FROM sensors WHERE id > 0"
