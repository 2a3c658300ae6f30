"""Physical plans: pushdown, pruning, no Python in the relational jobs."""

from roadlake.plans import accidents, fuel, report


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python_nodes(spark, sf01):
    for df in (accidents.format_accidents(spark, sf01), report.department_report(spark, sf01),
               fuel.format_fuel_prices(spark, sf01)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_snapshot_filter_and_pruning_reach_the_scan(spark, sf01):
    p = plan(fuel.format_fuel_prices(spark, sf01))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot" in p
    assert "ReadSchema: struct<snapshot:string,cp:string,prix:" in p
    assert "pdv_id" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_vehicle_scan_reads_two_columns(spark, sf01):
    p = plan(accidents.format_accidents(spark, sf01))
    schemas = [line.split("ReadSchema: ")[1] for line in p.split("\n") if "ReadSchema" in line]
    assert "struct<Num_Acc:bigint,catv:string>" in schemas


def test_vehicles_are_counted_per_accident_before_the_join(spark, sf01):
    p = plan(accidents.accidents_by_department(spark, sf01))
    assert "HashAggregate(keys=[Num_Acc" in p
    assert "partial_count" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    p = plan(fuel.cheapest_stations_top_k(spark, sf01))
    assert "WindowGroupLimit" in p and "Partial" in p
