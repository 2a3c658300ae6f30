"""Analytics over the lake: station clusters, accident hotspots, risk model.

All three run as Spark jobs: k-means uses MLlib and a Lloyd refinement with
k broadcast centres; hotspots use a spatial grid so each accident only meets
the accidents of neighbouring cells; the risk model is an MLlib pipeline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codes import INTEGER_PATTERN, decimal_coordinate

EARTH_RADIUS_M = 6371000.0


# --- k-means on station coordinates ------------------------------------------

def station_points(stations: DataFrame, snapshot: str) -> DataFrame:
    """Distinct stations of a snapshot with integer coordinates, in degrees."""
    lat = F.trim("latitude")
    lon = F.trim("longitude")
    return (stations.where(F.col("snapshot") == snapshot)
            .where(lat.rlike(INTEGER_PATTERN) & lon.rlike(INTEGER_PATTERN))
            .select("pdv_id", (lat.try_cast("long") / 100000.0).alias("lat"),
                    (lon.try_cast("long") / 100000.0).alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .dropDuplicates(["pdv_id"]))


def _nearest(points: DataFrame, centres: list[tuple[int, float, float]], *more: Column) -> DataFrame:
    """Assign every point to its nearest centre.

    The k centres are literals of the expression (k is a parameter, not a
    data size), so the assignment is a projection with no join or shuffle.
    Ties go to the lower cluster number.
    """
    cand = F.array(*[F.struct(((F.col("lat") - F.lit(la)) ** 2 + (F.col("lon") - F.lit(lo)) ** 2).alias("d2"),
                              F.lit(i).alias("cluster"))
                     for i, la, lo in centres])
    return points.select("pdv_id", "lat", "lon", F.array_min(cand)["cluster"].alias("cluster"), *more)


def _farthest_point(assigned: DataFrame, stats: list[tuple[int, float, float]]) -> tuple[float, float]:
    """The point farthest from its cluster's centre (one aggregation)."""
    lat_map = F.create_map(*[F.lit(x) for i, la, _ in stats for x in (i, la)])
    lon_map = F.create_map(*[F.lit(x) for i, _, lo in stats for x in (i, lo)])
    d2 = ((F.col("lat") - F.element_at(lat_map, F.col("cluster"))) ** 2
          + (F.col("lon") - F.element_at(lon_map, F.col("cluster"))) ** 2)
    row = assigned.select(F.max_by(F.struct("lat", "lon"), d2).alias("p")).first()
    return float(row.p.lat), float(row.p.lon)


def _centres(assigned: DataFrame) -> list[tuple[int, float, float]]:
    rows = (assigned.groupBy("cluster").agg(F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"))
            .orderBy("cluster").collect())
    return [(r["cluster"], float(r["c_lat"]), float(r["c_lon"])) for r in rows]


def station_clusters_kmeans(stations: DataFrame, snapshot: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Cluster stations of one snapshot into k geographic groups.

    MLlib's k-means gives the starting centres. Lloyd steps then run until no
    point changes cluster, so each point's centre is its nearest and each
    centre is the mean of its points; a cluster that empties restarts at the
    point farthest from its centre, so there are k clusters whenever there
    are k distinct positions. Only the k centres (a parameter-sized list)
    travel through the driver; points stay on the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = station_points(stations, snapshot).checkpoint()
    if points.isEmpty():
        return points.select("pdv_id", F.lit(0).alias("cluster"),
                             F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_long"))
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=30, tol=0.0, initMode="k-means||").fit(vec)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    assigned = _nearest(points, centres).checkpoint()
    wanted = min(k, points.select("lat", "lon").distinct().count())
    while True:
        stats = _centres(assigned)
        centres = [(new, la, lo) for new, (_, la, lo) in enumerate(stats)]
        if len(centres) < wanted:
            # An emptied cluster restarts at the point farthest from its centre.
            far = _farthest_point(assigned, stats)
            centres.append((len(centres), far[0], far[1]))
        renumber = F.create_map(*[F.lit(x) for new, (old, _, _) in enumerate(stats) for x in (old, new)])
        # The old cluster travels along as a column, so seeing whether any point moved needs no join.
        reassigned = _nearest(assigned, centres, F.element_at(renumber, F.col("cluster")).alias("old")).checkpoint()
        assigned = reassigned.drop("old")
        if reassigned.where(F.col("cluster") != F.col("old")).isEmpty():
            break
    final = _centres(assigned)
    lat_map = F.create_map(*[F.lit(x) for i, la, _ in final for x in (i, la)])
    lon_map = F.create_map(*[F.lit(x) for i, _, lo in final for x in (i, lo)])
    return assigned.select("pdv_id", F.col("cluster").cast("int").alias("cluster"),
                           F.element_at(lat_map, F.col("cluster")).alias("centre_lat"),
                           F.element_at(lon_map, F.col("cluster")).alias("centre_long"))


# --- Accident hotspots -------------------------------------------------------

def _unit_vector(lat_deg, lon_deg):
    lat = F.radians(lat_deg)
    lon = F.radians(lon_deg)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _haversine_m(lat1, lon1, lat2, lon2):
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.sin(dlat / 2) ** 2
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlon / 2) ** 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


_FINE_CELL = ["fx", "fy", "fz"]
_BLOCK = ["bx", "by", "bz"]
#: A block is a cube of 4 x 4 x 4 fine cells, so a fine cell's block is its number shifted by two bits.
_BLOCK_BITS = 2
#: Locations within the radius lie at most this many fine cells apart on each axis.
_FINE_REACH = 2


def _own_block(df: DataFrame) -> DataFrame:
    """``df`` with the block that holds each row's fine cell."""
    return df.withColumns({b: F.shiftright(f, _BLOCK_BITS) for f, b in zip(_FINE_CELL, _BLOCK)})


def _reached_blocks(df: DataFrame) -> DataFrame:
    """``df`` once for each of the 8 blocks that hold the fine cells within the radius."""
    for f, b in zip(_FINE_CELL, _BLOCK):
        df = df.withColumn(b, F.explode(F.sequence(F.shiftright(F.col(f) - _FINE_REACH, _BLOCK_BITS),
                                                   F.shiftright(F.col(f) + _FINE_REACH, _BLOCK_BITS))))
    return df


def accident_hotspots(caracteristiques: DataFrame, radius_m: float = 200.0,
                      min_points: int = 10) -> DataFrame:
    """Density-based hotspots: cores have >= min_points accidents within radius.

    * Accidents at identical coordinates collapse into one weighted location,
      so a placeholder position holding many rows costs one location.
    * Locations are unit vectors on a 3-D grid of fine cells, whose diagonal
      equals the chord of the radius, so two locations in one fine cell are
      always within the radius. Neighbours are looked up in blocks of fine
      cells: those of a location lie in at most 8 blocks.
    * A fine cell holding >= min_points accidents makes all of them cores with
      no pairing. Only locations of the other cells are paired, to count their
      neighbours.
    * All cores of one fine cell are linked, so the link graph has one node
      per fine cell; nodes are joined when some pair of their cores is within
      the radius, and connected areas come from ``connected_labels``.

    The tables joined here grow with the accidents, while their estimated
    sizes come from a compressed file and miss the copies made for neighbouring
    blocks. The merge hints keep them from being collected for a broadcast.
    """
    chord = 2.0 * math.sin(radius_m / (2.0 * EARTH_RADIUS_M))
    fine = chord / math.sqrt(3.0) * (1.0 - 1e-9)
    lat = decimal_coordinate("lat").cast("double")
    lon = decimal_coordinate("long").cast("double")
    acc = (caracteristiques.select("Num_Acc", lat.alias("lat"), lon.alias("lon"))
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .dropDuplicates(["Num_Acc"])).checkpoint()
    cells = [F.floor(v / fine).cast("long").alias(f) for v, f in zip(_unit_vector(F.col("lat"), F.col("lon")), _FINE_CELL)]
    locs = (acc.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
            .select("lat", "lon", "w", *cells))
    locs = locs.join(locs.groupBy(*_FINE_CELL).agg(F.sum("w").alias("cell_w")).hint("merge"), _FINE_CELL).checkpoint()

    counts = _neighbour_counts(locs, radius_m, min_points)
    core_locs = (locs.join(counts.hint("merge"), ["lat", "lon"], "left")
                 .where((F.col("cell_w") >= min_points) | (F.col("n") >= min_points))
                 .select("lat", "lon", *_FINE_CELL)).checkpoint()

    if core_locs.isEmpty():
        return acc.sparkSession.createDataFrame([], "Num_Acc bigint, hotspot_id bigint, hotspot_size bigint")
    edges = _cell_links(core_locs, chord, radius_m)

    core_acc = (acc.join(core_locs.select("lat", "lon", F.struct(*_FINE_CELL).alias("node")).hint("merge"), ["lat", "lon"])
                .select("Num_Acc", "node"))
    # Node ids are the smallest accident number of each cell, so labels are
    # node ids and the final label is the smallest Num_Acc of the hotspot.
    ids = core_acc.groupBy("node").agg(F.min("Num_Acc").alias("nid")).checkpoint()
    id_edges = (edges.join(ids.withColumnRenamed("node", "a").withColumnRenamed("nid", "a_id"), "a")
                .join(ids.withColumnRenamed("node", "b").withColumnRenamed("nid", "b_id"), "b")
                .select("a_id", "b_id")).checkpoint()
    labels = connected_labels(ids.select("nid"), id_edges)
    members = core_acc.join(ids, "node").join(labels, "nid")
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("hotspot_size"))
    return members.join(sizes, "label").select("Num_Acc", F.col("label").alias("hotspot_id"),
                                               "hotspot_size")


def _neighbour_counts(locs: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """(lat, lon, n): accidents within the radius of each location whose fine cell holds too few."""
    probes = _reached_blocks(locs.where(F.col("cell_w") < min_points)
                             .select(F.col("lat").alias("plat"), F.col("lon").alias("plon"), *_FINE_CELL)).drop(*_FINE_CELL)
    within = _haversine_m(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")) <= radius_m
    return (probes.join(_own_block(locs).select("lat", "lon", "w", *_BLOCK).hint("merge"), _BLOCK).where(within)
            .groupBy(F.col("plat").alias("lat"), F.col("plon").alias("lon")).agg(F.sum("w").alias("n")))


def _cell_links(core_locs: DataFrame, chord: float, radius_m: float) -> DataFrame:
    """Pairs (a, b) of fine cells holding cores within the radius of each other, in both directions.

    Each cell is summarised by the bounding box of its core locations (as
    unit vectors). For neighbouring cells, boxes whose farthest corners are
    within the chord are linked and boxes whose nearest faces are beyond it
    are not, with no point pairs; only the undecided cell pairs compare
    their core locations one by one.
    """
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    pts = core_locs.select("lat", "lon", F.struct(*_FINE_CELL).alias("node"), *_FINE_CELL,
                           x.alias("x"), y.alias("y"), z.alias("z"))
    corners = [f"{n}{c}" for c in ("x", "y", "z") for n in ("lo", "hi")]
    boxes = pts.groupBy("node", *_FINE_CELL).agg(
        *[f(c).alias(f"{n}{c}") for c in ("x", "y", "z") for n, f in (("lo", F.min), ("hi", F.max))])
    reached = _reached_blocks(boxes).select(F.col("node").alias("a"), *_BLOCK, *[F.col(c).alias(f"a_{c}") for c in corners])
    own = _own_block(boxes).select(F.col("node").alias("b"), *_BLOCK, *corners)
    gap = sum(F.greatest(F.lit(0.0), F.col(f"a_lo{c}") - F.col(f"hi{c}"), F.col(f"lo{c}") - F.col(f"a_hi{c}")) ** 2
              for c in ("x", "y", "z"))
    span = sum(F.greatest(F.abs(F.col(f"a_hi{c}") - F.col(f"lo{c}")), F.abs(F.col(f"hi{c}") - F.col(f"a_lo{c}"))) ** 2
               for c in ("x", "y", "z"))
    margin = 1e-9
    near = (reached.join(own.hint("merge"), _BLOCK)
            .where((F.col("a") < F.col("b")) & (gap <= (chord * (1 + margin)) ** 2))
            .select("a", "b", (span <= (chord * (1 - margin)) ** 2).alias("sure"))).checkpoint()
    a_pts = pts.select(F.col("node").alias("a"), F.col("lat").alias("plat"), F.col("lon").alias("plon"))
    b_pts = pts.select(F.col("node").alias("b"), "lat", "lon")
    within = _haversine_m(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")) <= radius_m
    checked = (near.where(~F.col("sure")).select("a", "b").join(a_pts.hint("merge"), "a").join(b_pts.hint("merge"), "b")
               .where(within).select("a", "b").distinct())
    links = near.where("sure").select("a", "b").unionByName(checked).checkpoint()
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes`` has ``nid``; ``edges`` has (a_id, b_id) in both directions.
    Each round propagates the smallest label over the edges, then jumps each
    node to its label's own label, so long chains collapse in a number of
    rounds logarithmic in their length rather than linear. The label table is
    checkpointed every round; the loop ends when no label changes.
    """
    labels = nodes.select("nid", F.col("nid").alias("label")).checkpoint()
    while True:
        cand = (edges.join(labels.withColumnRenamed("nid", "b_id"), "b_id")
                .groupBy("a_id").agg(F.min("label").alias("cand")))
        spread = (labels.join(cand.withColumnRenamed("a_id", "nid"), "nid", "left")
                  .select("nid", "label", F.least("label", F.coalesce("cand", "label")).alias("l1")))
        jumped = (spread.join(spread.select(F.col("nid").alias("l1"), F.col("l1").alias("l2")), "l1", "left")
                  .select("nid", "label", F.least("l1", F.coalesce("l2", "l1")).alias("new")))
        step = jumped.select("nid", F.col("new").alias("label"),
                             (F.col("new") < F.col("label")).alias("changed")).checkpoint()
        labels = step.select("nid", "label")
        if step.where("changed").isEmpty():
            break
    return labels


# --- Two-wheeler risk model ---------------------------------------------------

def risk_features(caracteristiques: DataFrame, vehicules: DataFrame) -> DataFrame:
    """One row per accident: features and whether a two-wheeler is involved."""
    from roadlake.functions.codes import department_code, hour_of_day, int_code, is_two_wheeler

    acc = caracteristiques.select(
        "Num_Acc", int_code("lum").alias("lighting"), int_code("atm").alias("weather"),
        hour_of_day("hrmn").alias("hour"), int_code("mois").alias("month"),
        department_code("dep").alias("department")).dropDuplicates(["Num_Acc"])
    label = (vehicules.groupBy("Num_Acc")
             .agg(F.max(is_two_wheeler("catv").cast("int")).alias("label")))
    return (acc.join(label, "Num_Acc", "left")
            .withColumn("label", F.coalesce("label", F.lit(0)).cast("double"))
            .fillna({"lighting": -9, "weather": -9, "hour": -9, "month": -9,
                     "department": "unknown"}))


def risk_model_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cats = ["lighting", "weather", "hour", "month", "department"]
    index = StringIndexer(inputCols=[c if c == "department" else c for c in cats],
                          outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep",
                          stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                           outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[index, onehot, assemble, lr])


def binned_auc(scored: DataFrame, bins: int = 1000) -> float | None:
    """Area under the ROC curve from a histogram of scores (one aggregation).

    Scores are bucketed into ``bins`` equal-width bins with positive and
    negative counts per bin; ties within a bin count half, as for tied
    scores. Only ``bins`` rows reach the driver whatever the data size.
    """
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.select(b.alias("b"), "label").groupBy("b")
            .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
            .orderBy("b").collect())
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if not total_pos or not total_neg:
        return None
    area, neg_below = 0.0, 0.0
    for r in hist:
        area += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return area / (total_pos * total_neg)


def two_wheeler_risk_model(caracteristiques: DataFrame, vehicules: DataFrame,
                           train_fraction: float = 0.8, seed: int = 11) -> tuple[DataFrame, dict]:
    """Fit on a seeded split, score every accident; returns (scores, metrics)."""
    from pyspark.ml.functions import vector_to_array

    from roadlake.session import new_run_dir

    # MLlib's RDD-based steps cannot run in a session whose jobs have used
    # Observation (the session object stops being serialisable), so the
    # features are staged as a table and modelled in a fresh session that
    # shares the same SparkContext.
    features = risk_features(caracteristiques, vehicules)
    staged = f"{new_run_dir(features.sparkSession, 'risk-features')}/features"
    features.write.mode("overwrite").parquet(staged)
    data = features.sparkSession.newSession().read.parquet(staged)
    split = F.xxhash64(F.lit(seed), "Num_Acc").bitwiseAND(F.lit(1023)) < int(train_fraction * 1024)
    train, test = data.where(split), data.where(~split)
    model = risk_model_pipeline().fit(train)
    scored_test = model.transform(test).select(
        "label", "prediction", vector_to_array("probability")[1].alias("p"))
    auc = binned_auc(scored_test)
    accuracy = scored_test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    scores = model.transform(data).select(
        "Num_Acc", F.col("label").cast("int").alias("two_wheeler"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))
    return scores, {"auc": auc, "accuracy": accuracy, "base_rate": data.agg(F.avg("label")).first()[0]}
