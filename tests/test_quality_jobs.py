"""Write jobs: validation split, dedupe counts, incremental extract, price history."""

import pytest
from pyspark.sql import functions as F

from oracle import normalize
from roadlake.operators import fuel
from roadlake.plans import fuel as fuel_plans
from roadlake.plans import quality


def test_validation_split(spark, sf01, scratch):
    c = spark.read.parquet(f"{sf01}/caracteristiques.parquet")
    quality.validate_accidents_job(c, f"{scratch}/valid", f"{scratch}/quarantine")
    valid = spark.read.parquet(f"{scratch}/valid")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert valid.count() + bad.count() == c.count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    sorted_ok = bad.where(F.col("reasons") != F.array_sort("reasons")).count()
    assert sorted_ok == 0


def test_validation_reasons_on_made_up_rows(spark):
    from roadlake.operators.accidents import accident_code_validation
    # accident rows made up for the test, each failing known checks
    rows = [(1, "31", "02", "2023", "9:05", "1", "2A", "1", "48,85", "2.35"),
            (2, "30", "02", "2023", "24:00", "6", "20", " -1", "91", "x"),
            (3, "1", "1", "2023", "00:00", "-1", "1", None, "0", "0")]
    df = spark.createDataFrame(rows, "Num_Acc long, jour string, mois string, an string, hrmn string, "
                                     "lum string, dep string, atm string, lat string, long string")
    got = {r.Num_Acc: r.reasons for r in accident_code_validation(df)[1].collect()}
    assert got == {1: ["date"], 2: ["date", "dep", "hour", "lighting", "position"], 3: ["weather"]}


def test_dedupe_reports_dropped_rows(spark, sf01, scratch):
    c = spark.read.parquet(f"{sf01}/caracteristiques.parquet")
    dropped = quality.dedupe_accidents_job(c, f"{scratch}/dedup")
    assert dropped == c.count() - c.distinct().count()


def test_incremental_extract_marks(spark, scratch):
    src = spark.createDataFrame([(i, f"l{i}", i) for i in range(1, 11)], "id long, location string, value int")
    table, mark = f"{scratch}/t", f"{scratch}/mark.json"
    assert quality.incremental_extract_job(src, table, mark) == (0, 10)
    assert quality.incremental_extract_job(src, table, mark) == (10, 10)
    more = src.unionByName(spark.createDataFrame([(11, "x", 1), (12, None, None)], src.schema))
    assert quality.incremental_extract_job(more, table, mark) == (10, 12)
    # a run that dies before storing its mark is rerun from the old mark: no copies
    quality._store_mark(mark, 10)
    quality.incremental_extract_job(more, table, mark)
    got = spark.read.parquet(table)
    assert got.count() == 12 and got.select("id").distinct().count() == 12


def test_incremental_price_history_equals_batch(spark, sf01, scratch):
    stations = spark.read.parquet(f"{sf01}/stations.parquet")
    table = f"{scratch}/history"
    for snap in sorted(r[0] for r in stations.select("snapshot").distinct().collect()):
        quality.price_history_job(spark, stations, snap, table)
    got = spark.read.parquet(table).select("pdv_id", "fuel", "valid_from", "valid_to", "price", "is_current")
    expected = fuel_plans.station_price_history_scd2(spark, sf01)
    assert normalize(got.collect()) == normalize(expected.collect())


def test_no_snapshot_in_history_source(spark):
    with pytest.raises(fuel.NoSnapshotError):
        fuel.newest_snapshot(spark.createDataFrame([], "snapshot string"))
