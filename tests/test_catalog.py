"""Catalog responses: golden case and brute-force checks on the test table."""

import json
import os
import re

import duckdb

from roadlake.operators import catalog as ops
from roadlake.plans import catalog as plans

# A catalog response made up for the test.
GOLDEN = {"resources": [
    {"title": "Caract-2023.csv", "url": "https://example.org/a.csv", "format": "CSV"},
    {"title": "lieux-2023", "url": "https://example.org/b.csv", "format": None},
    {"title": None, "url": "https://example.org/vehicules-2023", "format": "text/csv"},
    {"title": "usagers-2022.csv", "url": "https://example.org/c.csv", "format": "csv"},
    {"title": "usagers 2023", "url": "https://example.org/d.pdf", "format": "pdf"},
    {"title": "vehicules et lieux 2023", "url": "https://example.org/e.csv", "format": "csv"},
    {"title": "Véhicules 2023", "url": "https://example.org/VEH.csv", "format": "csv"},
]}
SCHEMA = "response_id long, dataset_id string, fetched_at timestamp, status int, body string"


def responses(spark, rows):
    import datetime as dt
    return spark.createDataFrame(
        [(i, d, dt.datetime(2024, 1, 1, i), s, b) for i, d, s, b in rows], SCHEMA)


def test_golden_catalog(spark):
    df = responses(spark, [(1, "d1", 200, json.dumps(GOLDEN)), (2, "d1", 500, "<html>"),
                           (3, "d1", 200, "not json"), (4, "d1", 200, json.dumps({"title": "x"}))])
    res = ops.catalog_resources(df)
    assert res.count() == 7
    matched = {r.pos: r.target_name for r in ops.matched_resources(res).collect()}
    assert matched == {0: "caracteristiques.csv", 1: "lieux.csv", 2: "vehicules.csv", 5: "lieux.csv"}
    last = {r.target_name: r.pos for r in ops.last_resource_per_target(ops.matched_resources(res)).collect()}
    assert last["lieux.csv"] == 5
    comp = {r.response_id: (r.found_count, r.distinct_targets, r.complete)
            for r in ops.ingest_completeness(df, ops.matched_resources(res)).collect()}
    assert comp == {1: (4, 3, False), 4: (0, 0, False)}
    assert ops.rejected_responses(df).count() == 2


def _usable_rows(tables):
    con = duckdb.connect()
    rows = con.execute(f"SELECT response_id, dataset_id, fetched_at, status, body FROM "
                       f"'{os.path.join(tables, 'catalog_responses.parquet')}'").fetchall()
    out = []
    for rid, ds, ts, status, body in rows:
        doc = None
        if status == 200 and body is not None:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
        out.append((rid, ds, ts, status, doc if isinstance(doc, dict) else None))
    return out


def _text(v):
    return v if isinstance(v, str) else None


def _resources(doc):
    res = doc.get("resources")
    return res if isinstance(res, list) else []


def _match(title, url, fmt, year):
    t = (title or "").lower()
    f = (fmt or "").lower()
    if url is None or not (year in t or year in url):
        return None
    if not ("csv" in f or url.endswith(".csv")):
        return None
    for kw, target in ops.TARGET_KEYWORDS:
        if kw in t or kw in url:
            return target
    return None


def test_catalog_resources_brute_force(spark, sf01):
    expected = []
    for rid, ds, _, _, doc in _usable_rows(sf01):
        if doc is None:
            continue
        for pos, e in enumerate(_resources(doc)):
            e = e if isinstance(e, dict) else {}
            expected.append((rid, ds, pos, _text(e.get("title")), _text(e.get("url")), _text(e.get("format"))))
    got = [tuple(r) for r in plans.catalog_resources(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_matched_resources_brute_force(spark, sf01):
    expected = []
    for rid, _, _, _, doc in _usable_rows(sf01):
        if doc is None:
            continue
        for pos, e in enumerate(_resources(doc)):
            e = e if isinstance(e, dict) else {}
            target = _match(_text(e.get("title")), _text(e.get("url")), _text(e.get("format")), "2023")
            if target:
                expected.append((rid, pos, e.get("url"), target))
    got = [tuple(r) for r in plans.matched_resources(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_catalog_changes_brute_force(spark, sf01):
    by_ds = {}
    for rid, ds, ts, _, doc in _usable_rows(sf01):
        if doc is not None:
            urls = {_text(e.get("url")) for e in _resources(doc) if isinstance(e, dict)} - {None}
            by_ds.setdefault(ds, []).append((ts, rid, urls))
    expected = []
    for ds, fetches in by_ds.items():
        prev = set()
        for ts, rid, urls in sorted(fetches, key=lambda x: (x[0], x[1])):
            expected += [(ds, rid, u, "added") for u in urls - prev]
            expected += [(ds, rid, u, "removed") for u in prev - urls]
            prev = urls
    got = [(r.dataset_id, r.response_id, r.url, r.change) for r in plans.catalog_changes(spark, sf01).collect()]
    assert sorted(got) == sorted(expected)


def test_fetch_health_brute_force(spark, sf01):
    rows = _usable_rows(sf01)
    got = {r.dataset_id: r for r in plans.catalog_fetch_health(spark, sf01).collect()}
    for ds in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == ds]
        ok = [r for r in mine if r[4] is not None]
        g = got[ds]
        assert (g.fetches, g.ok_fetches, g.failed_fetches) == (len(mine), len(ok), len(mine) - len(ok))
        assert g.error_statuses == sorted({r[3] for r in mine if r[3] != 200})
        if ok:
            last = max(ok, key=lambda r: (r[2], r[0]))
            assert g.last_resource_count == len(_resources(last[4]))
        else:
            assert g.last_resource_count is None


def test_year_coverage_brute_force(spark, sf01):
    rows = _usable_rows(sf01)
    expected = {}
    for ds in {r[1] for r in rows}:
        ok = [r for r in rows if r[1] == ds and r[4] is not None]
        if not ok:
            continue
        doc = max(ok, key=lambda r: (r[2], r[0]))[4]
        for year in range(2000, 2100):
            for e in _resources(doc):
                e = e if isinstance(e, dict) else {}
                target = _match(_text(e.get("title")), _text(e.get("url")), _text(e.get("format")), str(year))
                if target:
                    expected.setdefault((ds, year), set()).add(target)
    got = {}
    for r in plans.resource_year_coverage(spark, sf01).collect():
        got[(r.dataset_id, r.year)] = {t for t, flag in [("caracteristiques.csv", r.has_caracteristiques),
                                                        ("lieux.csv", r.has_lieux),
                                                        ("vehicules.csv", r.has_vehicules),
                                                        ("usagers.csv", r.has_usagers)] if flag}
    assert got == expected
    assert re.match(r"\d+", "2023")


def test_catalog_jobs_side_outputs(spark, caplog):
    df = responses(spark, [(1, "d1", 200, json.dumps(GOLDEN)), (2, "d1", 500, "<html>"),
                           (3, "d1", 200, "[1, 2]")])
    res, rejected = plans.catalog_resources_job(df)
    assert rejected == 2 and res.count() == 7
    with caplog.at_level("WARNING"):
        out = plans.ingest_completeness_job(df).collect()
    assert [(r.response_id, r.complete) for r in out] == [(1, False)]
    assert "do not cover all 4 accident files" in caplog.text


def test_downloads_land_and_failed_datasets_are_reported(spark, scratch, caplog):
    names = {"caracteristiques": b"c", "lieux": b"l", "vehicules": b"v", "usagers": b"u"}
    os.makedirs(f"{scratch}/site")
    for name, content in names.items():
        with open(f"{scratch}/site/{name}-2023.csv", "wb") as out:
            out.write(content)

    def body(folder):
        return json.dumps({"resources": [{"title": f"{name} 2023", "format": "csv",
                                          "url": f"file://{scratch}/{folder}/{name}-2023.csv"} for name in names]})

    catalog = responses(spark, [(1, "whole", 200, body("site")), (2, "gone", 200, body("missing"))])
    manifest, completeness = plans.ingest_accident_files(spark, catalog, plans.http_fetch, f"{scratch}/raw")
    assert sorted(r.object_key for r in manifest.collect()) == [
        f"gouv_accidents/2023/whole/{name}.csv" for name in sorted(names)]
    with open(f"{scratch}/raw/gouv_accidents/2023/whole/lieux.csv", "rb") as landed:
        assert landed.read() == b"l"
    assert {r.dataset_id: (r.found_count, r.complete) for r in completeness.collect()} == {
        "whole": (4, True), "gone": (0, False)}
    assert "dataset gone" in caplog.text
