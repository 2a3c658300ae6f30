"""The nearest fuel station of every accident, on a sphere.

Points are taken as unit vectors, so poles and the date line need no special
care: the nearer the vectors, the nearer the places. Stations are cut at medians
into boxes within boxes. The boxes nearest to a place give a first distance, and
then only boxes that reach closer than that are opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codes import decimal_coordinate, int_code
from roadlake.operators.fuel import fuel_price_quotes, newest_snapshot
from roadlake.session import ship_package

EARTH_RADIUS_KM = 6371.0
#: Stations that are searched at a time; beyond that, all places are searched again for the next part.
STATIONS_AT_ONCE = 500_000
#: Distances that differ by less (in km) are the same: a hundredth of a millimetre.
SAME_DISTANCE_KM = 1e-8
_LEAF = 8
_PLACES = 4096


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Places given in degrees as vectors of length 1."""
    phi, theta = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)], axis=1)


def great_circle_km(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Great-circle distance of places given as (latitude, longitude) in degrees."""
    (lat_a, lon_a), (lat_b, lon_b) = (np.radians(p) for p in (a, b))
    chord = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))


class NearestStations:
    """Stations (ids, latitudes, longitudes) in nested boxes: box i holds boxes 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        vectors = unit_vectors(latitudes[order], longitudes[order])
        self.depth = max(0, math.ceil(math.log2(len(ids) / _LEAF)))
        parts, low, high = [np.arange(len(ids))], [], []
        for level in range(self.depth + 1):
            low += [vectors[part].min(axis=0) for part in parts]
            high += [vectors[part].max(axis=0) for part in parts]
            if level < self.depth:
                parts = [half for part in parts for half in self._halves(part, vectors)]
        self.low, self.high = np.array(low), np.array(high)
        #: Members of the innermost boxes; a box with fewer repeats its last one.
        size = max(map(len, parts))
        self.members = order[np.array([np.pad(part, (0, size - len(part)), mode="edge") for part in parts])]
        self.ids, self.latitudes, self.longitudes = ids, latitudes, longitudes

    @staticmethod
    def _halves(part: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        widest = np.argmax(np.ptp(vectors[part], axis=0))
        return np.array_split(part[np.argsort(vectors[part, widest], kind="stable")], 2)

    def _gap(self, places: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """Straight distance from each place to its box, 0 inside."""
        return np.linalg.norm(np.maximum(0, np.maximum(self.low[boxes] - places, places - self.high[boxes])), axis=1)

    def _members(self, box: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        members = self.members[box - (2 ** self.depth - 1)]
        return members, great_circle_km((latitudes[:, None], longitudes[:, None]), (self.latitudes[members], self.longitudes[members]))

    def search(self, latitudes: np.ndarray, longitudes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of each place's nearest station, the smallest of equally near ones, and its distance in km."""
        places = unit_vectors(latitudes, longitudes)
        box = np.zeros(len(places), int)
        for _ in range(self.depth):
            left = 2 * box + 1
            box = left + (self._gap(places, left + 1) < self._gap(places, left))
        reach = self._members(box, latitudes, longitudes)[1].min(axis=1)
        # The chord of that distance, and a little more for rounding.
        chord = 2 * np.sin(np.minimum(reach / (2 * EARTH_RADIUS_KM), np.pi / 2)) + 1e-11
        place, box = np.arange(len(places)), np.zeros(len(places), int)
        for _ in range(self.depth):
            place, box = np.tile(place, 2), np.concatenate([2 * box + 1, 2 * box + 2])
            near = self._gap(places[place], box) <= chord[place]
            place, box = place[near], box[near]
        members, km = self._members(box, latitudes[place], longitudes[place])
        nearest = np.full(len(places), np.inf)
        np.minimum.at(nearest, place, km.min(axis=1))
        tied = np.where(km <= nearest[place, None] + SAME_DISTANCE_KM, self.ids[members], np.iinfo(np.int64).max).min(axis=1)
        ids = np.full(len(places), np.iinfo(np.int64).max)
        np.minimum.at(ids, place, tied)
        return ids, nearest


def station_offers(stations: DataFrame, fuel: str = "Gazole") -> DataFrame:
    """pdv_id, latitude and longitude in degrees and the lowest price above 0 of ``fuel`` in the newest snapshot.

    Stations without whole-number coordinates or without such a price are left out.
    """
    newest = stations.where(F.col("snapshot") == newest_snapshot(stations))
    prices = (fuel_price_quotes(newest).where((F.col("fuel") == fuel) & (F.col("price") > 0))
              .groupBy("pdv_id").agg(F.min("price").alias("price")))
    places = (newest.select("pdv_id", (int_code("latitude") / 100000).alias("latitude"), (int_code("longitude") / 100000).alias("longitude"))
              .where("latitude is not null and longitude is not null")
              .groupBy("pdv_id").agg(F.min(F.struct("latitude", "longitude")).alias("place")))
    return places.join(prices, "pdv_id").select("pdv_id", "place.latitude", "place.longitude", "price")


def accident_places(caracteristiques: DataFrame) -> DataFrame:
    """Num_Acc, latitude and longitude in degrees of every accident whose coordinates are numbers."""
    def degrees(name: str) -> Column:
        return decimal_coordinate(name).cast("double").alias(name)

    return (caracteristiques.select("Num_Acc", degrees("lat"), degrees("long")).where("lat is not null and long is not null")
            .groupBy("Num_Acc").agg(F.min(F.struct("lat", "long")).alias("place"))
            .select("Num_Acc", F.col("place.lat").alias("latitude"), F.col("place.long").alias("longitude")))


def nearest_station_price(accidents: DataFrame, offers: DataFrame, at_once: int = STATIONS_AT_ONCE) -> DataFrame:
    """Num_Acc, pdv_id, distance_km and price of the nearest offer, however far; no rows without offers.

    ``accidents`` is as ``accident_places`` returns it and ``offers`` as
    ``station_offers``. Offers reach the executors in parts of about
    ``at_once``, each of which is searched for all accidents.
    """
    spark = accidents.sparkSession
    ship_package(spark)
    offers = offers.persist()
    parts = math.ceil(offers.count() / at_once)
    schema = "Num_Acc long, pdv_id long, distance_km double"

    def nearest_of(part: int) -> DataFrame:
        rows = offers.where(F.pmod(F.xxhash64("pdv_id"), F.lit(parts)) == part).select("pdv_id", "latitude", "longitude").toArrow()
        boxes = spark.sparkContext.broadcast(NearestStations(*(c.to_numpy() for c in rows.columns)) if rows.num_rows else None)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches if boxes.value else ():
                for start in range(0, batch.num_rows, _PLACES):
                    number, latitude, longitude = (c.to_numpy(zero_copy_only=False) for c in batch.slice(start, _PLACES).columns)
                    ids, km = boxes.value.search(latitude, longitude)
                    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(km)], ["Num_Acc", "pdv_id", "distance_km"])

        return accidents.select("Num_Acc", "latitude", "longitude").mapInArrow(search, schema)

    if not parts:
        return spark.createDataFrame([], f"{schema}, price double")
    found = reduce(DataFrame.unionByName, map(nearest_of, range(parts)))
    if parts > 1:
        nearest = found.groupBy("Num_Acc").agg(F.min("distance_km").alias("least"))
        found = (found.join(nearest, "Num_Acc").where(F.col("distance_km") <= F.col("least") + SAME_DISTANCE_KM)
                 .groupBy("Num_Acc").agg(F.min("pdv_id").alias("pdv_id"), F.min("distance_km").alias("distance_km")))
    return found.join(offers.select("pdv_id", "price"), "pdv_id").select("Num_Acc", "pdv_id", "distance_km", "price")
