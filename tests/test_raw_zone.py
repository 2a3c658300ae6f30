"""Raw-zone files: archives, XML documents, accident CSV, mirroring."""

import datetime as dt
import hashlib
import io
import os
import zipfile

import pytest
from roadlake.sinks import object_store

SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def files(spark, items):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in items], SCHEMA)


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Station feeds made up for the test; the second one is truncated on purpose.
XML_OK = ('<?xml version="1.0" encoding="ISO-8859-1"?>\n<pdv_liste>'
          '<pdv id="10" cp="01000"><ville>Péronnas</ville><prix nom="Gazole" valeur="1.750"/><prix nom="E10"/></pdv>'
          '<pdv cp="75001"><prix nom="SP98" valeur="2.0"/></pdv>'
          '<group><pdv id="99" cp="99999"/></group></pdv_liste>').encode("iso-8859-1")
XML_TRUNCATED = b'<?xml version="1.0"?><pdv_liste><pdv id="1" cp="75001"><prix nom="Gazole"'


def test_mirror_objects_byte_for_byte(spark, scratch):
    items = [("sensor_data.csv", b"id,location,value\n1,Paris-Sud,42\n"),
             ("gouv_fuel\\2024-01-02\\data.zip", zip_bytes({"a.xml": XML_OK})),
             ("_hidden.txt", b""), (".dot", b"x")]
    dest = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(dest, "raw"))
    with open(os.path.join(dest, "raw", "keep.txt"), "wb") as fh:
        fh.write(b"other key")
    manifest = object_store.mirror_raw_zone(files(spark, items), dest).collect()
    assert {r.object_key for r in manifest} == {"raw/sensor_data.csv", "raw/gouv_fuel/2024-01-02/data.zip",
                                                "raw/_hidden.txt", "raw/.dot"}
    for path, content in items:
        key = "raw/" + path.replace("\\", "/")
        with open(os.path.join(dest, key), "rb") as fh:
            assert fh.read() == content
    assert open(os.path.join(dest, "raw", "keep.txt"), "rb").read() == b"other key"
    with pytest.raises(object_store.DuplicateKeyError):
        object_store.mirror_raw_zone(files(spark, [("a/b", b"1"), ("a\\b", b"2")]), dest)


def test_fuel_archive_landing(spark, scratch):
    from roadlake.operators.ingest import fuel_archive_landing
    arch = zip_bytes({"PrixCarburants_instantane.xml": XML_OK, "readme.txt": b"x"})
    df = files(spark, [("gouv_fuel/2024-01-02/0001/data.zip", arch), ("gouv_fuel/2024-01-03/0002/data.zip", b"")])
    manifest = object_store.put_objects(fuel_archive_landing(df), scratch).collect()
    assert sorted(r.object_key for r in manifest) == [
        "gouv_fuel/2024-01-02/0001/PrixCarburants_instantane.xml", "gouv_fuel/2024-01-02/0001/data.zip",
        "gouv_fuel/2024-01-03/0002/data.zip"]
    with open(os.path.join(scratch, "gouv_fuel/2024-01-02/0001/PrixCarburants_instantane.xml"), "rb") as fh:
        assert fh.read() == XML_OK
    dated = object_store.put_objects(fuel_archive_landing(df, run_date="2024-02-01"), scratch).collect()
    assert "gouv_fuel/2024-02-01/0001/data.zip" in {r.object_key for r in dated}


def test_fuel_archives_without_a_folder_below_the_date(spark):
    from roadlake.operators.ingest import fuel_archive_landing
    df = files(spark, [(path, b"") for path in (
        "gouv_fuel/2024-01-02/data.zip", "gouv_fuel/2024-01-02/am.zip", "gouv_fuel/2024-01-02/pm.zip", "data.zip")])
    today = spark.sql("SELECT string(current_date())").first()[0]
    assert sorted(r.object_key for r in fuel_archive_landing(df).collect()) == sorted([
        "gouv_fuel/2024-01-02/data.zip", "gouv_fuel/2024-01-02/am/data.zip", "gouv_fuel/2024-01-02/pm/data.zip",
        f"gouv_fuel/{today}/data.zip"])


def test_accident_landing_and_completeness(spark, scratch):
    from roadlake.operators import ingest
    fetched = spark.createDataFrame(
        [("d1", "caracteristiques.csv", "u1", 200, bytearray(b"a")), ("d1", "lieux.csv", "u2", 404, None),
         ("d1", "vehicules.csv", "u3", 200, bytearray(b"v"))],
        "dataset_id string, target_name string, url string, status int, content binary")
    manifest = object_store.put_objects(ingest.accident_landing(fetched), scratch).collect()
    assert sorted(r.object_key for r in manifest) == ["gouv_accidents/2023/d1/caracteristiques.csv",
                                                      "gouv_accidents/2023/d1/vehicules.csv"]
    comp = ingest.download_completeness(fetched).first()
    assert (comp.found_count, comp.distinct_targets, comp.complete) == (2, 2, False)


def test_members_land_beside_their_archive(spark, scratch):
    from roadlake.plans import quality
    arch = zip_bytes({"PrixCarburants_instantane.xml": XML_OK})
    df = files(spark, [("gouv_fuel\\2024-01-02\\0001\\data.zip", arch), ("gouv_fuel/2024-01-03/x/data.zip", b"")])
    manifest = quality.land_archive_members_job(df, f"{scratch}/raw", f"{scratch}/q").collect()
    assert [r.object_key for r in manifest] == ["gouv_fuel/2024-01-02/0001/PrixCarburants_instantane.xml"]
    with open(f"{scratch}/raw/gouv_fuel/2024-01-02/0001/PrixCarburants_instantane.xml", "rb") as fh:
        assert fh.read() == XML_OK
    assert [r.path for r in spark.read.parquet(f"{scratch}/q").collect()] == ["gouv_fuel/2024-01-03/x/data.zip"]
