"""Golden cases for the accident and fuel formatting and the department report."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from roadlake.operators import accidents as acc
from roadlake.operators import fuel
from roadlake.operators import report
from roadlake.plans import lake

# Accident, vehicle and station rows below are made up for the test.
CARAC = [
    # Num_Acc, mois, lum, dep, atm
    (202300000001, "1", "1", "75", "1"),
    (202300000002, "2", "5", "75", "4"),
    (202300000003, "3", "1", "01", "2"),
    (202300000004, "4", "3", "2A", "1"),
    (202300000005, "5", "1", "971", "8"),
    (202300000006, "6", "2", "13", ""),
    (202300000007, "7", "1", "69", "1"),
    (202300000008, "8", "1", "33", "-1"),
]
VEH = [
    (202300000001, "33"), (202300000001, "02"), (202300000001, "07"),
    (202300000002, "30"), (202300000002, ""), (202300000003, "2"),
    (202300000004, "31"), (202300000005, "32"), (202300000006, "34"),
    (202300000007, "07"), (202300000008, "33"), (202300000099, "33"),
]
PRICES = [
    ("75001", [("Gazole", "1.900"), ("SP98", "2.000")]),
    ("75012", [("SP98", "2.101")]),
    ("13001", [("SP98", "2.0001")]),
    ("01000", [("Gazole", "1.750"), ("E10", ""), ("E85", None)]),
    ("20000", [("Gazole", "1.990")]),
    ("97100", [("Gazole", "1.880")]),
    ("69001", [("Gazole", "1.800")]),
    ("59000", [("Gazole", "0")]),
    ("33000", []),
    ("7", [("Gazole", "9.000")]),
    (None, [("Gazole", "9.000")]),
]
STATION_SCHEMA = ("snapshot string, pdv_id long, cp string, "
                  "prix array<struct<nom:string,id:string,maj:string,valeur:string>>")


def carac_df(spark, rows=CARAC):
    return spark.createDataFrame(
        [(n, "1", m, "2023", "10:00", lum, dep, atm) for n, m, lum, dep, atm in rows],
        "Num_Acc long, jour string, mois string, an string, hrmn string, lum string, dep string, atm string")


def veh_df(spark, rows=VEH):
    return spark.createDataFrame([(n, f"id{i}", "A01", c) for i, (n, c) in enumerate(rows)],
                                 "Num_Acc long, id_vehicule string, num_veh string, catv string")


def stations_df(spark, prices=PRICES, snapshot="2024-01-02", older=True):
    rows = []
    for i, (cp, entries) in enumerate(prices):
        rows.append((snapshot, i, cp, [(n, "1", "2024-01-02 10:00:00", v) for n, v in entries]))
    if older:
        # an older snapshot with other prices must be ignored
        rows.append(("2024-01-01", 100, "75001", [("Gazole", "1", "2024-01-01 10:00:00", "5.0")]))
    return spark.createDataFrame(rows, STATION_SCHEMA)


def test_formatted_tables(spark):
    clean = acc.format_accidents(carac_df(spark), veh_df(spark))
    assert clean.count() == 8
    fuel_clean = fuel.format_fuel_prices(stations_df(spark))
    assert sorted(r.department for r in fuel_clean.collect()) == ["01", "13", "20", "59", "69", "75", "97"]
    quotes = fuel.snapshot_quotes(stations_df(spark))
    assert quotes.count() == 9


def test_department_report_golden(spark):
    by_dep = acc.accidents_by_department(acc.format_accidents(carac_df(spark), veh_df(spark)))
    rows = [tuple(r) for r in report.department_report(by_dep, fuel.format_fuel_prices(stations_df(spark))).collect()]
    assert rows == [("75", 3, 2.0, 2.0), ("13", 1, None, 2.0), ("01", 1, 2.0, 1.75)]


def test_blank_minus_one_category_changes_nothing(spark):
    extra = VEH + [(202300000001, " -1"), (202300000003, None), (202300000003, "x")]
    a = acc.format_accidents(carac_df(spark), veh_df(spark, extra))
    assert a.count() == 8


def test_unpadded_and_padded_departments(spark):
    rows = [(1, "1", "1", " 1", "1"), (2, "1", "1", "1 ", "1"), (3, "1", "1", "", "1"), (4, "1", "1", None, "1")]
    out = acc.accident_attributes(carac_df(spark, rows)).orderBy("Num_Acc").collect()
    assert [r.department for r in out] == ["01", "01", None, None]


def test_strict_price_parsing_fails_and_lenient_skips(spark):
    bad = [("75001", [("Gazole", "1,9"), ("SP98", "2.0")])]
    with pytest.raises(Exception):
        fuel.format_fuel_prices(stations_df(spark, bad, older=False), strict=True).collect()
    rows = fuel.format_fuel_prices(stations_df(spark, bad, older=False), strict=False).collect()
    assert [(r.department, r.avg_fuel_price) for r in rows] == [("75", 2.0)]


def test_no_snapshot_raises(spark):
    empty = spark.createDataFrame([], STATION_SCHEMA)
    with pytest.raises(fuel.NoSnapshotError):
        fuel.latest_snapshot(empty)


def test_report_job_writes_parquet_and_one_ordered_json_file(spark, scratch):
    acc_path, fuel_path = f"{scratch}/acc", f"{scratch}/fuel"
    assert lake.format_accidents_job(carac_df(spark), veh_df(spark), acc_path) == 8
    quotes, departments = lake.format_fuel_job(stations_df(spark), fuel_path)
    assert (quotes, departments) == (9, 7)
    _, n = lake.department_report_job(spark, acc_path, fuel_path, f"{scratch}/out",
                                      f"{scratch}/json", preview=0)
    assert n == 3
    files = glob.glob(os.path.join(scratch, "json", "part-*"))
    assert len(files) == 1
    lines = [json.loads(x) for x in open(files[0], encoding="utf-8")]
    assert [d["department"] for d in lines] == ["75", "13", "01"]
    assert "avg_weather_score" not in lines[1]
    # rerunning replaces the outputs
    lake.department_report_job(spark, acc_path, fuel_path, f"{scratch}/out", f"{scratch}/json", preview=0)
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_accident_csv_reader_by_header_name(spark, scratch):
    path = os.path.join(scratch, "carac.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("extra;atm;Num_Acc;dep;mois;lum\nx;1;202300000001;75;1;1\ny;;202300000002;2A;2;3\n")
    df = lake.read_accident_csv(spark, path)
    out = acc.accident_attributes(df).orderBy("Num_Acc").collect()
    assert [(r.department, r.month, r.lighting, r.weather) for r in out] == [("75", 1, 1, 1), ("2A", 2, 3, None)]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(str(i), v, 1.5) for i, v in enumerate([0, 600, 601, 1000, 1001, None])],
                               "department string, total_accidents long, avg_fuel_price double")
    tiers = [r.risk_category for r in report.index_documents(df).orderBy(F.col("department").cast("int")).collect()]
    assert tiers == ["Green Zone (Safe)", "Green Zone (Safe)", "Orange Zone", "Orange Zone",
                     "Red Zone (Dangerous)", None]
