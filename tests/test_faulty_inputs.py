"""Inputs that once gave wrong results or stopped a job; all rows are made up for the tests."""

import os
import shutil

import pytest

from roadlake.operators import accidents, fuel, merge, report
from roadlake.plans import alerts as alert_jobs
from roadlake.sinks.object_store import put_objects


def test_equal_quotes_survive_trimming_and_open_no_version(spark):
    quotes = spark.createDataFrame([("75", 1, "E10", s, 1.334) for s in ("a", "b", "b", "b") for _ in range(3)],
                                   "department string, pdv_id long, fuel string, snapshot string, price double")
    row = fuel.robust_department_price(quotes).first()
    assert (row.kept, row.removed) == (12, 0)
    assert fuel.price_versions(fuel.station_snapshot_prices(quotes)).count() == 1


def test_correlation_without_variance_is_null(spark):
    by_department = spark.createDataFrame([("01", 5, 1.0), ("02", 5, 1.0)], "department string, total_accidents long, avg_weather_score double")
    prices = spark.createDataFrame([("01", 1.5), ("02", 1.7)], "department string, avg_fuel_price double")
    row = report.fuel_accident_correlation(by_department, prices).first()
    assert row.departments == 2 and row.pearson is None and row.spearman is None


def test_grid_cells_use_every_digit(spark):
    acc = spark.createDataFrame([(1, "48,099999999999", "-0,000000000001")], "Num_Acc long, lat string, long string")
    vehicles = spark.createDataFrame([], "Num_Acc long, catv string")
    row = accidents.accident_geo_grid(acc, vehicles).first()
    assert (row.lat_cell, row.long_cell) == (480, -1)


def test_reading_one_manifest_row_leaves_every_object(spark, scratch):
    objects = spark.createDataFrame([(f"k/{i}", bytearray(b"x")) for i in range(40)], "object_key string, content binary").repartition(8)
    assert len(put_objects(objects, scratch).take(1)) == 1
    assert len(os.listdir(f"{scratch}/k")) == 40
    with pytest.raises(Exception):
        put_objects(objects, "nosuchstore://bucket/x")


def test_topic_folder_replacement_and_impossible_time(spark, scratch, sf001):
    messages = spark.read.parquet(f"{sf001}/alert_messages.parquet")
    extra = messages.limit(1).selectExpr("key", "encode('{\"timestamp\": 1700000000000000, \"city\": \"X\", \"alert\": \"a\", \"severity\": 1}', 'UTF-8') as value",
                                         "topic", "partition", "cast(999999999 as bigint) as offset", "timestamp", "timestampType")
    messages.limit(50).write.parquet(f"{scratch}/one/alert_messages.parquet")
    messages.unionByName(extra).repartition(3).write.parquet(f"{scratch}/two/alert_messages.parquet")
    few = alert_jobs.ingest_alert_stream(spark, f"{scratch}/one").count()
    shutil.rmtree(f"{scratch}/one/alert_messages.parquet")
    shutil.copytree(f"{scratch}/two/alert_messages.parquet", f"{scratch}/one/alert_messages.parquet")
    assert alert_jobs.ingest_alert_stream(spark, f"{scratch}/one").count() == alert_jobs.ingest_alert_stream(spark, sf001).count() > few


def test_interrupted_merge_keeps_the_old_rows(spark, scratch, monkeypatch):
    table = f"{scratch}/merged"
    merge.replace_table(spark.range(5), table)
    real, calls = merge._rename, []

    def stops_before_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped here by the test")
        real(*args)

    monkeypatch.setattr(merge, "_rename", stops_before_the_second)
    with pytest.raises(OSError):
        merge.replace_table(spark.range(9), table)
    monkeypatch.setattr(merge, "_rename", real)
    assert merge.read_if_exists(spark, table).count() == 5
    merge.replace_table(merge.read_if_exists(spark, table).unionByName(spark.range(5, 7)), table)
    assert merge.read_if_exists(spark, table).count() == 7
