"""Analytics and approximate jobs, checked against brute-force computations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlake.operators import analytics, fuel
from roadlake.plans import accidents as acc_plans
from roadlake.plans import analytics as an_plans
from roadlake.plans import fuel as fuel_plans
from roadlake.plans import report as report_plans

R = 6371000.0


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def _brute_hotspots(points, radius=200.0, min_points=10):
    ids = list(points)
    nb = {i: [j for j in ids if _haversine(points[i], points[j]) <= radius] for i in ids}
    cores = {i for i in ids if len(nb[i]) >= min_points}
    label = {}
    for c in sorted(cores):
        if c in label:
            continue
        stack, comp = [c], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack.extend(y for y in nb[x] if y in cores and y not in comp)
        for x in comp:
            label[x] = (min(comp), len(comp))
    return {i: label[i] for i in cores}


def test_hotspots_match_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = {}
    n = 1
    # a tight cluster, a chain of small groups 150 m apart, a stack of identical
    # coordinates, a sparse group of 9, and scattered points (made-up positions)
    for _ in range(25):
        pts[n] = (48.85 + rng.normal(0, 0.0003), 2.35 + rng.normal(0, 0.0004)); n += 1
    for k in range(6):
        for _ in range(10):
            pts[n] = (45.0 + k * 0.00135 + rng.normal(0, 0.00005), 4.0 + rng.normal(0, 0.00005)); n += 1
    for _ in range(12):
        pts[n] = (43.3, 5.4); n += 1
    for _ in range(9):
        pts[n] = (44.0 + rng.normal(0, 0.0001), 1.0 + rng.normal(0, 0.0001)); n += 1
    for _ in range(40):
        pts[n] = (42 + rng.uniform(0, 8), -4 + rng.uniform(0, 12)); n += 1
    rows = [(k, f"{la:.8f}".replace(".", ","), f"{lo:.8f}") for k, (la, lo) in pts.items()]
    rows += [(10_000, None, "2,0"), (10_001, "abc", "2,0"), (1, rows[0][1], rows[0][2])]
    df = spark.createDataFrame(rows, "Num_Acc long, lat string, long string")
    got = {r.Num_Acc: (r.hotspot_id, r.hotspot_size) for r in analytics.accident_hotspots(df).collect()}
    parsed = {k: (float(a.replace(",", ".")), float(b)) for k, a, b in rows[:len(pts)]}
    assert got == _brute_hotspots(parsed)
    assert len(got) > 60


def test_hotspot_neighbours_are_shuffled_not_broadcast(spark):
    locs = spark.range(100).selectExpr("45 + id / 1e4 as lat", "4D as lon", "1L as w", "id as fx", "-id as fy", "7L as fz", "1L as cell_w")
    plan = analytics._neighbour_counts(locs, 200.0, 10)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    reached = analytics._reached_blocks(locs)
    assert reached.count() == 8 * locs.count() == reached.distinct().count()


def test_kmeans_laws(spark, sf01):
    out = an_plans.station_clusters_kmeans(spark, sf01, k=8).toPandas()
    stations = spark.read.parquet(f"{sf01}/stations.parquet")
    pts = analytics.station_points(stations, fuel.newest_snapshot(stations)).toPandas()
    m = out.merge(pts, on="pdv_id")
    assert len(m) == len(pts) and out.pdv_id.is_unique
    centres = m.groupby("cluster")[["centre_lat", "centre_long"]].first()
    assert len(centres) == min(8, len(pts))
    means = m.groupby("cluster")[["lat", "lon"]].mean()
    assert np.allclose(means.values, centres.values, atol=1e-6)
    d = ((m[["lat"]].values - centres.centre_lat.values[None, :]) ** 2
         + (m[["lon"]].values - centres.centre_long.values[None, :]) ** 2)
    own = d[np.arange(len(m)), [list(centres.index).index(c) for c in m.cluster]]
    assert np.all(np.sqrt(own) <= np.sqrt(d.min(axis=1)) + 1e-6)


def test_robust_price_brute_force(spark, sf01):
    quotes = fuel_plans.newest_quotes(spark, sf01).toPandas()
    got = {r.department: r for r in fuel_plans.robust_department_price(spark, sf01).collect()}
    for dep, g in quotes.groupby("department"):
        p = g.price.to_numpy()
        rounds = 0
        while True:
            m, s = p.mean(), p.std()
            keep = np.abs(p - m) <= 3 * s
            if keep.all():
                break
            p, rounds = p[keep], rounds + 1
        r = got[dep]
        assert (r.kept, r.removed, r.rounds) == (len(p), len(g) - len(p), rounds)
        assert math.isclose(r.price, p.mean(), rel_tol=1e-9)


def test_many_trimming_rounds_take_one_pass(spark):
    # Made-up prices with ever farther outliers: every round removes one more of them.
    prices = [1.0 + i / 1000 for i in range(100)] * 20 + [4.0 ** i for i in range(1, 13)]
    quotes = spark.createDataFrame([("75", p) for p in prices] + [(None, 1.0)], "department string, price double")
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("trimming", "one department with many rounds")
    trimmed = fuel.robust_department_price(quotes)
    before = len(status.getJobIdsForGroup("trimming"))
    (row,) = trimmed.collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert before == 0 and (row.kept, row.removed) == (2000, 12) and row.rounds > 5
    assert math.isclose(row.price, 1.0495)


def test_quantiles_within_rank_bounds(spark, sf01):
    quotes = fuel_plans.newest_quotes(spark, sf01).toPandas()
    for r in fuel_plans.fuel_price_quantiles_approx(spark, sf01).collect():
        prices = np.sort(quotes[quotes.department == r.department].price.to_numpy())
        n = len(prices)
        assert r.quotes == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v in set(prices[lo - 1:hi])


def test_distinct_stations_within_five_percent(spark, sf01):
    st = spark.read.parquet(f"{sf01}/stations.parquet").where(F.length("cp") >= 2)
    exact = {r[0]: r[1] for r in st.groupBy(F.substring("cp", 1, 2)).agg(F.countDistinct("pdv_id")).collect()}
    for r in fuel_plans.stations_distinct_approx(spark, sf01).collect():
        assert abs(r.stations - exact[r.department]) <= 0.05 * exact[r.department]


def test_sample_is_repeatable_and_sized(spark, sf01):
    a = acc_plans.sample_accidents_by_department(spark, sf01, seed=3)
    b = acc_plans.sample_accidents_by_department(spark, sf01, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    pop = (spark.read.parquet(f"{sf01}/caracteristiques.parquet")
           .select("Num_Acc", acc_plans.ops.department_code("dep").alias("d"))
           .where("d is not null").distinct().groupBy("d").count().collect())
    sizes = {r.department: r["count"] for r in a.groupBy("department").count().collect()}
    for r in pop:
        n = r["count"]
        s = sizes.get(r.d, 0)
        assert 1 <= s <= max(1, 0.01 * n + 3 * math.sqrt(0.01 * n) + 1)
        assert s >= 0.01 * n - (3 * math.sqrt(0.01 * n) + 1)


def test_correlation_brute_force(spark, sf01):
    rep = report_plans.department_report(spark, sf01).toPandas()
    by_dep, fuel_df = report_plans.report_inputs(spark, sf01)
    unrounded = by_dep.join(fuel_df, "department").toPandas()
    got = report_plans.fuel_accident_correlation(spark, sf01).first()
    x, y = unrounded.avg_fuel_price, unrounded.total_accidents.astype(float)
    assert got.departments == len(rep)
    assert math.isclose(got.pearson, x.corr(y), rel_tol=1e-9)
    assert math.isclose(got.spearman, x.rank().corr(y.rank()), rel_tol=1e-9)


def test_risk_model_beats_base_rate_on_held_out_rows(spark, sf01):
    c = spark.read.parquet(f"{sf01}/caracteristiques.parquet")
    v = spark.read.parquet(f"{sf01}/vehicules.parquet")
    scores, metrics = analytics.two_wheeler_risk_model(c, v)
    assert scores.count() == c.select("Num_Acc").distinct().count()
    base = max(metrics["base_rate"], 1 - metrics["base_rate"])
    assert metrics["accuracy"] >= base - 0.02
    assert metrics["auc"] > 0.5
    assert pd.Series([r.probability for r in scores.limit(50).collect()]).between(0, 1).all()


def test_latency_percentiles_within_rank_bounds(spark, sf01):
    from roadlake.plans import alerts as alert_plans
    from roadlake.streaming import alerts as alert_ops
    ingested = alert_plans.ingested_alerts(spark, sf01)
    delays = (ingested.select(F.to_date("broker_time").alias("day"),
                              alert_ops.delay_seconds(F.col("broker_time"), F.col("event_time")).alias("d"))
              .toPandas())
    for r in alert_plans.alert_latency_percentiles_approx(spark, sf01).collect():
        d = np.sort(delays[delays.day == r.day].d.to_numpy())
        n = len(d)
        assert r.messages == n and math.isclose(r.max_delay, d[-1], rel_tol=1e-12)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert d[lo - 1] - 1e-9 <= v <= d[hi - 1] + 1e-9


def test_run_row_counts_agree_with_the_jobs(spark, sf01):
    from roadlake.plans import lake
    r = lake.run_row_counts(spark, sf01).first()
    assert r.accident_rows == acc_plans.format_accidents(spark, sf01).count()
    assert r.fuel_departments == fuel_plans.format_fuel_prices(spark, sf01).count()
    assert r.report_rows == report_plans.department_report(spark, sf01).count() == r.documents
    assert r.price_quotes == fuel_plans.newest_quotes(spark, sf01).count()


def test_connected_labels_on_a_long_chain_and_islands(spark):
    n = 200
    chain = [(i, i + 1) for i in range(1, n)] + [(i + 1, i) for i in range(1, n)]
    extra = [(500, 501), (501, 500), (700, 702), (702, 700)]
    nodes = spark.createDataFrame([(i,) for i in list(range(1, n + 1)) + [500, 501, 700, 702, 900]], "nid long")
    edges = spark.createDataFrame(chain + extra, "a_id long, b_id long")
    got = {r.nid: r.label for r in analytics.connected_labels(nodes, edges).collect()}
    assert all(got[i] == 1 for i in range(1, n + 1))
    assert got[501] == 500 and got[702] == 700 and got[900] == 900


def test_risk_model_learns_a_planted_signal(spark):
    # Accidents made up for the test: night-time (lighting 5) accidents after
    # 22:00 always involve a two-wheeler, daytime ones never do.
    rng = np.random.default_rng(3)
    acc_rows, veh_rows = [], []
    for i in range(1, 2001):
        night = bool(rng.integers(0, 2))
        hour = f"{int(rng.integers(22, 24)) if night else int(rng.integers(8, 18))}:{int(rng.integers(0, 60)):02d}"
        acc_rows.append((i, "1", str(int(rng.integers(1, 13))), "2023", hour, "5" if night else "1",
                         str(int(rng.integers(1, 96))), str(int(rng.integers(1, 10)))))
        veh_rows.append((i, f"v{i}", "A01", "33" if night else "07"))
    c = spark.createDataFrame(acc_rows, "Num_Acc long, jour string, mois string, an string, hrmn string, "
                                        "lum string, dep string, atm string")
    v = spark.createDataFrame(veh_rows, "Num_Acc long, id_vehicule string, num_veh string, catv string")
    scores, metrics = analytics.two_wheeler_risk_model(c, v)
    assert metrics["auc"] > 0.9 and metrics["accuracy"] > 0.9
    assert scores.count() == 2000


def test_kmeans_keeps_k_clusters_with_repeated_positions(spark):
    # Stations made up for the test: many share a few positions.
    rows = []
    for i in range(60):
        lat, lon = [(4800000, 200000), (4800100, 200100), (4500000, 400000), (4300000, 500000),
                    (4300050, 500050)][i % 5]
        rows.append(("2024-01-08", i, str(lat), str(lon)))
    rows.append(("2024-01-08", 999, "x", "1"))
    df = spark.createDataFrame(rows, "snapshot string, pdv_id long, latitude string, longitude string")
    out = analytics.station_clusters_kmeans(df, "2024-01-08", k=4).toPandas()
    assert len(out) == 60 and out.cluster.nunique() == 4
    few = analytics.station_clusters_kmeans(df, "2024-01-08", k=7).toPandas()
    assert few.cluster.nunique() == 5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hotspots_random_blobs_match_brute_force(spark, seed):
    # Made-up accident positions: a few dense blobs at random spacing plus noise.
    rng = np.random.default_rng(seed)
    pts, n = {}, 1
    for _ in range(4):
        clat, clon = 45 + rng.uniform(0, 0.01), 3 + rng.uniform(0, 0.01)
        for _ in range(int(rng.integers(8, 40))):
            pts[n] = (clat + rng.normal(0, 0.0008), clon + rng.normal(0, 0.0011)); n += 1
    for _ in range(60):
        pts[n] = (45 + rng.uniform(0, 0.012), 3 + rng.uniform(0, 0.012)); n += 1
    rows = [(k, f"{la:.8f}", f"{lo:.8f}".replace(".", ",")) for k, (la, lo) in pts.items()]
    df = spark.createDataFrame(rows, "Num_Acc long, lat string, long string")
    got = {r.Num_Acc: (r.hotspot_id, r.hotspot_size) for r in analytics.accident_hotspots(df).collect()}
    parsed = {k: (float(a), float(b.replace(",", "."))) for k, a, b in rows}
    assert got == _brute_hotspots(parsed)
    assert len(set(h for h, _ in got.values())) >= 1
