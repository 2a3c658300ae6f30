"""Analytics jobs: station clusters, accident hotspots, two-wheeler risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import analytics as ops
from roadlake.operators.fuel import newest_snapshot
from roadlake.session import use_utc, work_root
from roadlake.sources.tables import read_table


def station_clusters_kmeans(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """k geographic clusters of the newest snapshot's stations."""
    use_utc(spark)
    work_root(spark)
    stations = read_table(spark, tables_dir, "stations")
    return ops.station_clusters_kmeans(stations, newest_snapshot(stations), k=k)


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core accidents of dense 200 m areas and the hotspot each belongs to."""
    use_utc(spark)
    work_root(spark)
    return ops.accident_hotspots(read_table(spark, tables_dir, "caracteristiques"))


def two_wheeler_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each accident involves a two-wheeler, from a fitted model."""
    use_utc(spark)
    work_root(spark)
    scores, _ = ops.two_wheeler_risk_model(read_table(spark, tables_dir, "caracteristiques"),
                                           read_table(spark, tables_dir, "vehicules"))
    return scores
