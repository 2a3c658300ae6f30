"""Reading an operational database table in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, user: str | None,
                    password: str | None, partition_column: str = "id",
                    num_partitions: int = 8, driver: str | None = None,
                    extra_options: dict[str, str] | None = None) -> DataFrame:
    """The whole table, read by ``num_partitions`` range slices of an integer key.

    Bounds come from one ``min``/``max`` aggregate pushed down to the database. Spark's slicing keeps rows
    below the lower or above the upper bound in the first and last slice,
    and null keys in the first, so no row is lost or read twice. Connection
    URL, table and credentials are parameters with no defaults.
    """
    base = {"url": url}
    if user is not None:
        base["user"] = user
    if password is not None:
        base["password"] = password
    if driver:
        base["driver"] = driver
    base.update(extra_options or {})
    bounds = (spark.read.format("jdbc").options(**base).option("dbtable", table)
              .option("pushDownAggregate", "true").load()
              .agg(F.min(partition_column), F.max(partition_column)).first())
    reader = spark.read.format("jdbc").options(**base).option("dbtable", table)
    if bounds is None or bounds[0] is None:
        return reader.load()
    lo, hi = int(bounds[0]), int(bounds[1])
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, min(num_partitions, hi - lo + 1))))
            .load())
