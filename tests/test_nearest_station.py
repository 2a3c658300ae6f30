"""The box search against comparing all places, near poles, the date line and with ties."""

import numpy as np
import pytest

from roadlake.operators.nearest_station import NearestStations, great_circle_km, nearest_station_price


def brute_force(ids, stations, places):
    km = great_circle_km((places[0][:, None], places[1][:, None]), stations)
    least = km.min(axis=1)
    return np.where(km <= least[:, None] + 1e-8, ids, 1 << 60).min(axis=1), least


@pytest.mark.parametrize("count", [1, 2, 9, 700])
def test_equals_brute_force(count):
    rng = np.random.default_rng(count)
    stations = np.round(rng.uniform(-90, 90, count), 1), np.round(rng.uniform(-180, 180, count), 1)
    stations[0][::7], stations[1][::5] = 90.0, 180.0
    ids = rng.permutation(count).astype(np.int64)
    places = np.r_[rng.uniform(-90, 90, 500), [90, -90, 0, 0, 5]], np.r_[rng.uniform(-180, 180, 500), [0, 17, 180, -180, -179.99]]
    found, km = NearestStations(ids, *stations).search(*places)
    expected, least = brute_force(ids, stations, places)
    assert np.array_equal(found, expected) and np.allclose(km, least, atol=1e-9)


def test_many_boxes_are_never_opened(monkeypatch):
    rng = np.random.default_rng(1)
    boxes, compared = NearestStations(np.arange(20000), rng.uniform(40, 50, 20000), rng.uniform(0, 9, 20000)), []
    members = NearestStations._members
    monkeypatch.setattr(NearestStations, "_members", lambda self, box, *a: compared.append(len(box)) or members(self, box, *a))
    boxes.search(rng.uniform(40, 50, 1000), rng.uniform(0, 9, 1000))
    assert sum(compared) < 8 * 1000


def test_parts_of_stations_give_the_same_result(spark):
    rng = np.random.default_rng(2)
    offers = spark.createDataFrame([(i, float(rng.integers(-9, 9)), float(rng.integers(-9, 9)), i / 10) for i in range(90)],
                                   "pdv_id long, latitude double, longitude double, price double")
    places = spark.createDataFrame([(i, float(rng.integers(-9, 9)), float(rng.integers(-9, 9))) for i in range(200)],
                                   "Num_Acc long, latitude double, longitude double")
    whole, parts = (sorted(map(tuple, nearest_station_price(places, offers, at_once=n).collect())) for n in (1000, 20))
    assert len(whole) == 200 and [r[:2] for r in whole] == [r[:2] for r in parts]
    assert nearest_station_price(places, offers.limit(0)).collect() == []
