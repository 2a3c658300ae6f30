"""Recorded downloads to landed files, formatted tables and the report, against a replay in plain Python."""

import csv
import io
import os
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from xml.etree import ElementTree

import pytest

from roadlake.operators import downloads as ops
from roadlake.plans import catalog, downloads
from roadlake.sources.files import NoFuelSnapshotError

TWO_WHEELERS = {2, 30, 31, 32, 33, 34}


def as_int(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text.strip()) else None


def replay(spark, tables):
    """(dataset_id, target_name) -> bytes, downloading every matched resource of every run in order."""
    attempts = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/fetched_files.parquet").collect():
        if r.status == 200:
            attempts[r.url].append((r.fetched_at, bytes(r.content or b"")))
    runs = {r.response_id: r for r in spark.read.parquet(f"{tables}/catalog_responses.parquet").collect()}
    resources = catalog.matched_resources(spark, tables).collect()
    in_place = {}
    for r in sorted(resources, key=lambda r: (runs[r.response_id].fetched_at, r.response_id, r.pos)):
        if attempts[r.url]:
            in_place[runs[r.response_id].dataset_id, r.target_name] = max(attempts[r.url])[1]
    return in_place


def lines_of(content):
    rows = [next(csv.reader([line], delimiter=";"), []) for line in content.decode().splitlines()]
    return [dict(zip(rows[0], row)) for row in rows[1:] if row and len(row) == len(rows[0])] if rows else []


def formatted(in_place):
    out = []
    for (dataset, target), content in in_place.items():
        if target != "vehicules.csv":
            continue
        accidents = defaultdict(list)
        for a in lines_of(in_place.get((dataset, "caracteristiques.csv"), b"")):
            accidents[as_int(a.get("Num_Acc"))].append(a)
        for v in lines_of(content):
            number = as_int(v.get("Num_Acc"))
            if number is not None and as_int(v.get("catv")) in TWO_WHEELERS:
                for a in accidents[number]:
                    dep = (a.get("dep") or "").strip()
                    out.append((dataset, number, dep.zfill(2) if dep else None, *(as_int(a.get(c)) for c in ("mois", "lum", "atm"))))
    return sorted(out, key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_formatted_accidents_equal_a_replay(spark, tables):
    got = downloads.format_accidents_from_files(spark, tables)
    assert sorted(map(tuple, got.collect()), key=str) == formatted(replay(spark, tables)) != []


def test_report_equals_a_replay(spark, tables):
    days = {}
    for r in sorted(spark.read.parquet(f"{tables}/fetched_files.parquet").where("status = 200").collect(), key=lambda r: r.fetched_at):
        if r.url.endswith(ops.FUEL_ADDRESS):
            try:
                archive = zipfile.ZipFile(io.BytesIO(r.content or b""))
                days[r.fetched_at.date()] = archive.read("PrixCarburants_instantane.xml")
            except (zipfile.BadZipFile, KeyError):
                pass
    feed = None
    for _, xml in sorted(days.items()):
        try:
            feed = ElementTree.fromstring(xml)
        except ElementTree.ParseError:
            pass
    prices, pairs = defaultdict(list), defaultdict(list)
    for station in feed.findall("pdv"):
        for price in station.findall("prix"):
            if len(station.get("cp") or "") >= 2 and (price.get("valeur") or "").strip():
                prices[station.get("cp")[:2]].append(Fraction(price.get("valeur").strip()))
    for _, _, department, _, _, weather in formatted(replay(spark, tables)):
        pairs[department].append(weather)
    rows = []
    for department in pairs.keys() & prices.keys():
        mean, weather = sum(prices[department]) / len(prices[department]), [w for w in pairs[department] if w is not None]
        rounded = (Decimal(mean.numerator) / Decimal(mean.denominator)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        rows.append((-mean, department, len(pairs[department]), sum(weather) / len(weather) if weather else None, float(rounded)))
    got = [tuple(r) for r in downloads.report_from_downloads(spark, tables).collect()]
    assert got == [row[1:] for row in sorted(rows)] != []


def archive_of(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name.replace("__", "/").replace("_xml", ".xml"), content)
    return out.getvalue()


FEED = "PrixCarburants_instantane_xml"


def test_fuel_downloads_replace_each_other_by_day(spark):
    good, later = archive_of(**{FEED: "<a/>", "docs__b": "1"}), archive_of(**{FEED: "<a>"})
    rows = [(200, "2024-01-01 08:00:00", good), (200, "2024-01-01 09:00:00", b"broken"), (200, "2024-01-02 01:00:00", good),
            (200, "2024-01-02 02:00:00", later), (404, "2024-01-03 01:00:00", good), (200, "2024-01-04 01:00:00", None)]
    fetched = spark.createDataFrame(rows, "status int, at string, content binary").selectExpr("status", "to_timestamp(at) fetched_at", "content")
    files = ops.fuel_objects(fetched)
    got = {r.object_key: bytes(r.content) for r in files.collect()}
    feed = "PrixCarburants_instantane.xml"
    assert got == {"gouv_fuel/2024-01-01/data.zip": b"broken", f"gouv_fuel/2024-01-01/{feed}": b"<a/>",
                   "gouv_fuel/2024-01-01/docs/b": b"1", "gouv_fuel/2024-01-02/data.zip": later,
                   f"gouv_fuel/2024-01-02/{feed}": b"<a>", "gouv_fuel/2024-01-02/docs/b": b"1", "gouv_fuel/2024-01-04/data.zip": b""}
    # The newest feed is cut short, so that of the day before counts.
    assert ops.newest_feed(files.withColumnRenamed("object_key", "path")) == f"gouv_fuel/2024-01-01/{feed}"


def test_fuel_archive_is_downloaded_and_landed(spark, scratch):
    with open(f"{scratch}/instantane", "wb") as f:
        f.write(archive_of(**{FEED: "<pdv_liste/>"}))
    keys = {r.object_key.split("/", 2)[2] for r in downloads.download_fuel_archive(spark, f"file://{scratch}/instantane", f"{scratch}/raw").collect()}
    assert keys == {"data.zip", "PrixCarburants_instantane.xml"}
    with pytest.raises(Exception, match="cannot download"):
        downloads.download_fuel_archive(spark, f"file://{scratch}/nothing", f"{scratch}/raw")


def test_bad_lines_and_resumed_runs(spark, scratch):
    body = '{"resources": [{"url": "u/carac-2023.csv", "title": "2023", "format": "csv"}, {"url": "u/veh-2023.csv", "format": "csv"}]}'
    responses = spark.createDataFrame([(1, "d", "2024-01-01", 200, body)], "response_id long, dataset_id string, at string, status int, body string"
                                      ).selectExpr("*", "to_timestamp(at) fetched_at")
    rows = [("u/carac-2023.csv", 200, b'mois;dep;Num_Acc\r\n1;"75";7\r\n2;1\r\n'), ("u/veh-2023.csv", 200, b"catv;Num_Acc\n 02;7\n33;8\n33;7\n"),
            ("u/opendata/instantane", 500, None)]
    fetched = spark.createDataFrame(rows, "url string, status int, content binary").selectExpr("*", "timestamp'2024-01-01' fetched_at")
    with pytest.raises(NoFuelSnapshotError):
        downloads.lake_from_downloads(spark, responses, fetched, f"{scratch}/lake")
    bad = spark.read.parquet(f"{scratch}/lake/formatted/accidents_quarantine").collect()
    assert [tuple(r) for r in bad] == [("gouv_accidents/2023/d/caracteristiques.csv", 3)]
    feed = archive_of(**{FEED: '<l><pdv cp="75001"><prix nom="a" valeur="1.823"/><prix nom="b" valeur="1.824"/></pdv></l>'})
    fetched = fetched.where("status = 200").union(spark.createDataFrame([("u/opendata/instantane", 200, feed)], "a string, b int, c binary")
                                                  .selectExpr("*", "timestamp'2024-01-01'"))
    downloads.land_accident_files(responses, fetched, f"{scratch}/other")
    spark.createDataFrame([], "object_key string").write.mode("ignore").parquet(f"{scratch}/lake/landed/accidents")
    # The landed archive is missing so far: only steps that ended are skipped.
    downloads.write_parquet(downloads.put_objects(ops.fuel_objects(fetched.where("url like '%instantane'")), f"{scratch}/lake/raw"),
                            f"{scratch}/lake/landed/fuel")
    report = downloads.lake_from_downloads(spark, responses.limit(0), fetched, f"{scratch}/lake", resume=True).collect()
    assert [tuple(r) for r in report] == [("75", 2, None, 1.824)]
