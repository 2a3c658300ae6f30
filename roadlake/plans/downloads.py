"""The lake from its downloads on: landing, formatting and the department report.

``lake_from_downloads`` runs all steps below one folder. Each step ends with a
complete table there, so a run that failed can be resumed: finished steps are
not done again. Any error ends the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import downloads as ops
from roadlake.operators import fuel as fuel_ops
from roadlake.operators.ingest import warn_if_incomplete
from roadlake.operators.raw_zone import parse_fuel_xml_files
from roadlake.plans.lake import department_report_job
from roadlake.session import new_run_dir, use_utc
from roadlake.sinks.files import write_parquet
from roadlake.sinks.object_store import put_objects
from roadlake.sources.files import NoFuelSnapshotError, raw_files_from_storage
from roadlake.sources.http import fetch_urls, urllib_opener
from roadlake.sources.tables import read_table


def land_accident_files(responses: DataFrame, fetched: DataFrame, raw_root: str) -> DataFrame:
    """Land the accident files that the recorded downloads leave in place; returns the manifest."""
    files = ops.accident_files_in_place(responses, fetched)
    complete = files.groupBy("dataset_id").agg(F.countDistinct("target_name").alias("distinct_targets"))
    warn_if_incomplete(complete.withColumn("complete", F.col("distinct_targets") == ops.catalog.TARGET_COUNT))
    return put_objects(ops.accident_objects(files), raw_root, distinct_keys=True)


def download_fuel_archive(spark: SparkSession, url: str, raw_root: str,
                          opener: Callable[[str], tuple[int, bytes]] = urllib_opener) -> DataFrame:
    """Download the fuel archive and land it with its members under today's date; returns the manifest.

    Fails when the download does.
    """
    use_utc(spark)
    fetched = fetch_urls(spark.createDataFrame([(url,)], "url string"), opener)
    failure = F.raise_error(F.concat(F.lit(f"cannot download {url}: "), F.coalesce("error", F.lit("no reply"))))
    checked = fetched.select(F.when(F.col("status") == 200, F.col("status")).otherwise(failure.cast("int")).alias("status"),
                             F.current_timestamp().alias("fetched_at"), "content")
    return put_objects(ops.fuel_objects(checked), raw_root, distinct_keys=True)


def format_landed_accidents(spark: SparkSession, raw_root: str, formatted_root: str) -> DataFrame:
    """Landed accident CSVs to the formatted table, with malformed lines beside it in quarantine."""
    lines_path = f"{new_run_dir(spark, 'accident-lines')}/rows"
    ops.accident_lines(raw_files_from_storage(spark, f"{raw_root}", "*.csv")).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    write_parquet(lines.where("not ok").select("path", "line"), f"{formatted_root}/accidents_quarantine")
    write_parquet(ops.format_accident_lines(lines), f"{formatted_root}/accidents_clean")
    return spark.read.parquet(f"{formatted_root}/accidents_clean")


def format_landed_fuel(spark: SparkSession, raw_root: str, formatted_root: str) -> DataFrame:
    """The newest well-formed station feed to exact mean prices per department."""
    files = raw_files_from_storage(spark, raw_root, "*.xml")
    feed = ops.newest_feed(files)
    if feed is None:
        raise NoFuelSnapshotError("no landed station feed is well-formed XML")
    stations, _ = parse_fuel_xml_files(files.where(F.col("path") == feed), strict=True)
    entries = stations.select("cp", F.explode("prices").alias("p")).select("cp", "p.valeur")
    # As decimal numbers, prices add up without rounding errors.
    prices = fuel_ops.mean_price_inputs(entries).withColumn("price", F.col("price").cast("decimal(28, 10)"))
    write_parquet(fuel_ops.department_means(prices), f"{formatted_root}/fuel_clean")
    return spark.read.parquet(f"{formatted_root}/fuel_clean")


def _is_complete(spark: SparkSession, table: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def lake_from_downloads(spark: SparkSession, responses: DataFrame, fetched: DataFrame, lake_root: str,
                        fuel_address: str = ops.FUEL_ADDRESS, resume: bool = False) -> DataFrame:
    """Land all downloads below ``lake_root``, format them and write the department report, which is returned.

    With ``resume``, steps whose tables an earlier run completed are left as they are.
    """
    use_utc(spark)
    raw, formatted, usage = f"{lake_root}/raw", f"{lake_root}/formatted", f"{lake_root}/usage"
    archive = fetched.where(F.endswith("url", F.lit(fuel_address)))
    steps: list[tuple[str, Callable[[], object]]] = [
        (f"{lake_root}/landed/accidents",
         lambda: write_parquet(land_accident_files(responses, fetched, raw), f"{lake_root}/landed/accidents")),
        (f"{lake_root}/landed/fuel",
         lambda: write_parquet(put_objects(ops.fuel_objects(archive), raw, distinct_keys=True), f"{lake_root}/landed/fuel")),
        (f"{formatted}/accidents_clean", lambda: format_landed_accidents(spark, raw, formatted)),
        (f"{formatted}/fuel_clean", lambda: format_landed_fuel(spark, raw, formatted)),
    ]
    for table, step in steps:
        if not (resume and _is_complete(spark, table)):
            step()
    report, _ = department_report_job(spark, f"{formatted}/accidents_clean", f"{formatted}/fuel_clean",
                                      f"{usage}/final_output", f"{usage}/final_output_json", preview=0)
    return report


def _recorded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables_dir, "catalog_responses"), read_table(spark, tables_dir, "fetched_files")


def ingest_accident_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the accident files of all recorded catalog runs; returns what was written."""
    return land_accident_files(*_recorded(spark, tables_dir), new_run_dir(spark, "accident-landing"))


def format_accidents_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the recorded accident files and write the formatted table of two-wheelers per dataset."""
    root = new_run_dir(spark, "accident-files")
    land_accident_files(*_recorded(spark, tables_dir), f"{root}/raw")
    return format_landed_accidents(spark, f"{root}/raw", f"{root}/formatted")


def report_from_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department report from one whole run over the recorded downloads."""
    return lake_from_downloads(spark, *_recorded(spark, tables_dir), new_run_dir(spark, "lake"))
