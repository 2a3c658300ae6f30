"""Property tests on generated dirty rows (codes, repeats, nulls)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import normalize
from roadlake.operators import accidents as acc

CATV = st.sampled_from(["02", "2", " 2", "30", "33 ", "34", "07", "7", "-1", " -1", "", None, "x", "99"])
DEP = st.sampled_from(["75", " 75", "1", "01", "2A", "971", "", None, " "])
ATM = st.sampled_from(["1", " -1", "-1", "9", "", None, "a"])
NUM = st.integers(min_value=1, max_value=6)

accidents_st = st.lists(st.tuples(NUM, DEP, ATM), min_size=0, max_size=12)
vehicles_st = st.lists(st.tuples(NUM, CATV), min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def frames(spark, accidents, vehicles):
    c = spark.createDataFrame([(n, "1", "1", "2023", "10:00", "1", d, a) for n, d, a in accidents],
                              "Num_Acc long, jour string, mois string, an string, hrmn string, lum string, "
                              "dep string, atm string")
    v = spark.createDataFrame([(n, f"v{i}", "A01", c_) for i, (n, c_) in enumerate(vehicles)],
                              "Num_Acc long, id_vehicule string, num_veh string, catv string")
    return c, v


@SETTINGS
@given(accidents=accidents_st, vehicles=vehicles_st, parts=st.integers(min_value=1, max_value=5))
def test_counted_pairs_equal_fanned_out_pairs(spark, accidents, vehicles, parts):
    c, v = frames(spark, accidents, vehicles)
    c, v = c.repartition(parts), v.repartition(parts)
    fanned = acc.accidents_by_department(acc.format_accidents(c, v))
    counted = acc.weighted_department_totals(acc.two_wheeler_pairs(c, v))
    assert normalize(fanned.collect()) == normalize(counted.collect())
    total = sum(r.total_accidents for r in counted.collect())
    assert total == acc.format_accidents(c, v).count()


@SETTINGS
@given(accidents=accidents_st, vehicles=vehicles_st)
def test_orphans_plus_matched_are_all_vehicles(spark, accidents, vehicles):
    c, v = frames(spark, accidents, vehicles)
    matched = v.join(c.select("Num_Acc").distinct(), "Num_Acc", "left_semi").count()
    assert acc.orphan_vehicles(c, v).count() + matched == len(vehicles)


@SETTINGS
@given(accidents=accidents_st, vehicles=vehicles_st)
def test_share_counts_every_vehicle_pair(spark, accidents, vehicles):
    c, v = frames(spark, accidents, vehicles)
    share = acc.two_wheeler_share_by_department(c, v).collect()
    pairs = (v.join(acc.accident_attributes(c), "Num_Acc").where("department is not null"))
    assert sum(r.vehicles for r in share) == pairs.count()
    assert sum(r.two_wheelers for r in share) == pairs.where(acc.is_two_wheeler("catv")).count()
