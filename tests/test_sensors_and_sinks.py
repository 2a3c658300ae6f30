"""Sensor extract (JDBC slices, CSV dialect) and the search-index load."""

import glob
import json
import os

import pytest

from roadlake.operators import sensors as ops
from roadlake.plans import lake
from roadlake.sinks import search_index
from roadlake.sinks.files import read_csv, write_csv
from roadlake.sources.jdbc import read_jdbc_table

# Sensor rows made up for the test, with awkward text on purpose.
ROWS = [(1, "Paris-Sud", 42), (2, "Lyon-Nord", 10), (3, ' a,"quoted" ', None), (4, "", -1),
        (5, None, 7), (6, "two\nlines", 1), (7, "cr\rhere", 2), (8, "  blanks  ", 3), (9, "Paris-Sud", 42)]
SCHEMA = "id long, location string, value int"


def test_csv_dialect_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{scratch}/out", single_file=True)
    text = open(glob.glob(f"{scratch}/out/part-*.csv")[0], "rb").read()
    assert text.startswith(b"id,location,value\n")
    assert b'3," a,""quoted"" ",\n' in text and b'\n4,"",-1\n' in text and b"\n5,,7\n" in text
    assert b"\r\n" not in text.replace(b"cr\rhere", b"")
    back = read_csv(spark, f"{scratch}/out", SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.limit(2), f"{scratch}/out")  # replaces the previous extract
    assert read_csv(spark, f"{scratch}/out", SCHEMA).count() == 2


def test_extract_matches_table(spark, sf01):
    table = spark.read.parquet(f"{sf01}/sensors.parquet")
    back = lake.extract_sensors_to_csv(spark, sf01)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_jdbc_slices_read_every_row_once(spark):
    # In-process Derby database, visible only to this test's JVM.
    url = "jdbc:derby:memory:roadlake_sensors;create=true"
    rows = [(i, f"loc{i % 7}", i % 13) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, SCHEMA)
    (df.write.format("jdbc").option("url", url).option("dbtable", "sensors")
     .option("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
     .option("createTableColumnTypes", "location VARCHAR(64)").mode("overwrite").save())
    got = read_jdbc_table(spark, url, "sensors", user=None, password=None, num_partitions=6,
                          driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    assert got.rdd.getNumPartitions() == 6
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_incremental_marks(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = ops.rows_after_mark(df, 0)
    mark = max(r.id for r in first.collect())
    assert first.count() == len(ROWS)
    assert ops.rows_after_mark(df, mark).count() == 0
    assert ops.rows_after_mark(df, 4).count() == 5


def test_index_load_requests(spark, scratch):
    report = spark.createDataFrame([("75", 1001, 2.0), ("13", 600, 1.9), ("01", 601, 1.8)],
                                   "department string, total_accidents long, avg_fuel_price double")
    transport = search_index.FolderTransport(f"{scratch}/req")
    docs, n = lake.publish_risk_index_job(report.repartition(2), transport, "bigdata_final")
    assert n == 3
    reqs = [json.load(open(p)) for p in glob.glob(f"{scratch}/req/*.json")]
    methods = sorted(r["method"] for r in reqs)
    assert methods.count("DELETE") == 1 and methods.count("PUT") == 1
    create = [r for r in reqs if r["method"] == "PUT"][0]
    props = json.loads(create["body"])["mappings"]["properties"]
    assert list(props) == ["department", "total_accidents", "avg_fuel_price", "risk_category"]
    assert [p["type"] for p in props.values()] == ["keyword", "integer", "float", "keyword"]
    bulk = [r for r in reqs if r["method"] == "POST"]
    lines = [json.loads(x) for r in bulk for x in r["body"].strip().split("\n")]
    ids = sorted(x["index"]["_id"] for x in lines[0::2])
    assert ids == ["01", "13", "75"]


def test_index_item_errors_fail(spark):
    class Rejecting:
        def request(self, method, path, body=None, content_type=None):
            if method == "POST":
                return 200, {"errors": True, "items": []}
            return 200, {}

    report = spark.createDataFrame([("75", 1001, 2.0)], "department string, total_accidents long, avg_fuel_price double")
    with pytest.raises(Exception):
        lake.publish_risk_index_job(report, Rejecting())
