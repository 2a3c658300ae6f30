"""Files on storage: listing, Spark XML reader, snapshot folder choice, helpers."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadlake.functions import epoch_seconds, from_epoch_seconds, json_encode, snapshot_label
from roadlake.sources import files

# A station feed made up for the test.
XML = ('<?xml version="1.0" encoding="ISO-8859-1"?>\n<pdv_liste>'
       '<pdv id="1" cp="01000"><ville>Péronnas</ville><prix nom="Gazole" valeur="1.750"/></pdv>'
       '<pdv id="2" cp="75001"><prix nom="SP98" valeur="2.0"/><prix nom="E10" valeur=""/></pdv>'
       '</pdv_liste>').encode("iso-8859-1")


def write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_manifest_and_latest_folder(spark, scratch):
    write(scratch, f"gouv_fuel/2024-01-01/{files.XML_NAME}", XML)
    write(scratch, f"gouv_fuel/2024-01-02/{files.XML_NAME}", XML)
    write(scratch, "gouv_fuel/2024-01-03/data.zip", b"PK")  # failed run: no feed file
    write(scratch, "sensor_data.csv", b"id,location,value\n")
    write(scratch, "_skipped.txt", b"x")
    manifest = files.file_manifest(spark, scratch)
    rel = sorted(r.relative_path for r in manifest.collect())
    assert rel == [f"gouv_fuel/2024-01-01/{files.XML_NAME}", f"gouv_fuel/2024-01-02/{files.XML_NAME}",
                   "gouv_fuel/2024-01-03/data.zip", "sensor_data.csv"]
    assert files.latest_fuel_snapshot_folder(manifest) == "2024-01-02"
    raw = files.raw_files_from_storage(spark, scratch)
    assert {r.path: bytes(r.content) for r in raw.collect()}["sensor_data.csv"] == b"id,location,value\n"
    with pytest.raises(files.NoFuelSnapshotError):
        files.latest_fuel_snapshot_folder(manifest.where(~F.col("relative_path").contains("xml")))


def test_spark_xml_reader(spark, scratch):
    write(scratch, "feed.xml", XML)
    rows = files.read_station_xml(spark, os.path.join(scratch, "feed.xml")).orderBy("cp").collect()
    assert [(r.cp, [tuple(p) for p in r.prix]) for r in rows] == [
        ("01000", [("Gazole", "1.750")]), ("75001", [("SP98", "2.0"), ("E10", "")])]


def test_encoding_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 14, 22, 13, 20, 123456), "Paris", 3,
                                 dt.date(2024, 1, 2))], "ts timestamp, city string, severity int, d date")
    r = df.select(epoch_seconds("ts").alias("e"), snapshot_label("d").alias("s"),
                  json_encode("city", "severity").alias("j")).first()
    assert r.e == 1700000000.123456 and r.s == "2024-01-02"
    assert json.loads(bytes(r.j)) == {"city": "Paris", "severity": 3}
    back = df.select(from_epoch_seconds(epoch_seconds("ts")).alias("t")).first().t
    assert back == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)


def test_fuel_formatting_from_storage(spark, scratch):
    from roadlake.plans import lake
    write(scratch, f"raw/gouv_fuel/2024-01-01/a/{files.XML_NAME}", XML.replace(b"1.750", b"9.000"))
    write(scratch, f"raw/gouv_fuel/2024-01-02/b/{files.XML_NAME}", XML)
    write(scratch, "raw/gouv_fuel/2024-01-03/c/data.zip", b"")
    snap, n = lake.format_fuel_from_files_job(spark, f"{scratch}/raw", f"{scratch}/fuel")
    assert (snap, n) == ("2024-01-02", 2)
    got = {r.department: r.avg_fuel_price for r in spark.read.parquet(f"{scratch}/fuel").collect()}
    assert got == {"01": 1.75, "75": 2.0}
