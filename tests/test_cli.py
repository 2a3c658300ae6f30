"""The command-line runner finds the jobs and runs one."""

from roadlake.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("department_report", "format_accidents", "ingest_alert_stream", "mirror_raw_zone",
                 "accident_hotspots", "catalog_changes"):
        assert name in jobs


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    assert main(["format_fuel_prices", sf001, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
