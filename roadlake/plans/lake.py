"""End-to-end jobs that write the lake's zones.

raw -> formatted: ``format_accidents_job`` and ``format_fuel_job``;
formatted -> usage: ``department_report_job``; usage -> search index:
``publish_risk_index_job``. Each job raises on failure instead of ending
normally, and counts its rows with ``Observation`` while writing, so no
extra pass over the data is needed for the run report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import accidents as acc_ops
from roadlake.operators import fuel as fuel_ops
from roadlake.operators import report as report_ops
from roadlake.session import new_run_dir, use_utc
from roadlake.sinks import search_index
from roadlake.sinks.files import read_csv, write_csv, write_parquet, write_single_json
from roadlake.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_INDEX = "bigdata_final"


def read_accident_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed accident CSV (';' separated, header), every column as text, by name."""
    return (spark.read.option("header", "true").option("sep", ";").option("quote", '"')
            .option("mode", "FAILFAST").csv(path))


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def format_accidents_job(caracteristiques: DataFrame, vehicules: DataFrame, out_path: str) -> int:
    """Write the formatted two-wheeler table; returns its row count."""
    df, obs = _count(acc_ops.format_accidents(caracteristiques, vehicules), "accident_rows")
    write_parquet(df, out_path)
    return int(obs.get["rows"])


def format_fuel_job(stations: DataFrame, out_path: str, strict: bool = True) -> tuple[int, int]:
    """Write the formatted fuel table of the newest snapshot.

    Returns (price quotes read, departments written).
    """
    snap = fuel_ops.newest_snapshot(stations)
    quotes_obs = Observation("price_quotes")
    entries = fuel_ops.price_entries(stations.where(F.col("snapshot") == snap))
    prices = (fuel_ops.mean_price_inputs(entries, strict)
              .observe(quotes_obs, F.count(F.lit(1)).alias("rows")))
    fuel, dep_obs = _count(fuel_ops.department_means(prices), "fuel_departments")
    write_parquet(fuel, out_path)
    quotes = int(quotes_obs.get["rows"])
    log.info("fuel prices: %d price quotes read from snapshot %s", quotes, snap)
    return quotes, int(dep_obs.get["rows"])


def department_report_job(spark: SparkSession, accidents_clean_path: str, fuel_clean_path: str,
                          parquet_path: str, json_path: str, preview: int = 10) -> tuple[DataFrame, int]:
    """Formatted zone to usage zone: Parquet report, one JSON Lines file, preview.

    The report is persisted once and reused by the preview and both writes.
    """
    accidents = spark.read.parquet(accidents_clean_path)
    fuel = spark.read.parquet(fuel_clean_path)
    report = report_ops.department_report(acc_ops.accidents_by_department(accidents), fuel)
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if preview:
            report.show(preview)
        counted, obs = _count(report, "report_rows")
        write_parquet(counted, parquet_path)
        write_single_json(report, json_path)
        return report, int(obs.get["rows"])
    finally:
        report.unpersist()


def publish_risk_index_job(report: DataFrame, transport, index: str = DEFAULT_INDEX) -> tuple[DataFrame, int]:
    """Report rows to typed, tiered documents, loaded with department as id."""
    docs = report_ops.index_documents(report)
    n = search_index.load_index(docs, transport, index, id_column="department")
    log.info("indexed %d documents into %s", n, index)
    return docs, n


@dataclass
class RunCounts:
    price_quotes: int
    accident_rows: int
    fuel_departments: int
    report_rows: int
    documents: int


def full_run(spark: SparkSession, caracteristiques: DataFrame, vehicules: DataFrame,
             stations: DataFrame, lake_root: str, transport, index: str = DEFAULT_INDEX) -> RunCounts:
    """Every step of a run, in the intended order, returning the row counts."""
    acc_path = f"{lake_root}/formatted/accidents_clean"
    fuel_path = f"{lake_root}/formatted/fuel_clean"
    accident_rows = format_accidents_job(caracteristiques, vehicules, acc_path)
    quotes, departments = format_fuel_job(stations, fuel_path)
    report, report_rows = department_report_job(
        spark, acc_path, fuel_path, f"{lake_root}/usage/final_output",
        f"{lake_root}/usage/final_output_json", preview=0)
    _, documents = publish_risk_index_job(spark.read.parquet(f"{lake_root}/usage/final_output"),
                                          transport, index)
    return RunCounts(quotes, accident_rows, departments, report_rows, documents)


def run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts of a full run over the input tables (one row).

    The run writes into a fresh folder under the session's work root and
    loads the index through a transport that records its requests there.
    """
    use_utc(spark)
    run = new_run_dir(spark, "full-run")
    counts = full_run(spark, read_table(spark, tables_dir, "caracteristiques"),
                      read_table(spark, tables_dir, "vehicules"),
                      read_table(spark, tables_dir, "stations"), run,
                      search_index.FolderTransport(f"{run}/index_requests"))
    return spark.createDataFrame(
        [(counts.price_quotes, counts.accident_rows, counts.fuel_departments,
          counts.report_rows, counts.documents)],
        "price_quotes long, accident_rows long, fuel_departments long, report_rows long, documents long")


def publish_risk_index(spark: SparkSession, tables_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Build the report, load it into the index, and return the documents sent.

    Without a search server the requests are recorded in a fresh folder under
    the work root; pass an ``HttpTransport`` to ``publish_risk_index_job`` for
    a live index.
    """
    from roadlake.plans.report import department_report

    run = new_run_dir(spark, "risk-index")
    report = department_report(spark, tables_dir)
    docs, _ = publish_risk_index_job(report, search_index.FolderTransport(f"{run}/requests"), index)
    return docs


SENSOR_SCHEMA = "id long, location string, value int"


def extract_table_to_csv(table: DataFrame, out_path: str) -> None:
    """Write a whole extracted table as a headed CSV, replacing the previous one."""
    write_csv(table, out_path)


def extract_sensors_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors table to CSV in the raw zone, returned as read back from the file.

    Here the extracted table is the ``sensors`` input; on a live database use
    ``roadlake.sources.jdbc.read_jdbc_table`` as the source.
    """
    run = new_run_dir(spark, "sensor-extract")
    out = f"{run}/raw/extracts/sensor_data"
    extract_table_to_csv(read_table(spark, tables_dir, "sensors").select("id", "location", "value"), out)
    return read_csv(spark, out, SENSOR_SCHEMA)


def mirror_raw_zone(spark: SparkSession, tables_dir: str, dest: str | None = None,
                    endpoint: str | None = None) -> DataFrame:
    """Copy every raw file to the object store; returns the manifest of written objects.

    ``dest`` is ``s3://<bucket>`` (for example ``s3://datalake``) or a
    folder; by default a fresh folder under the work root.
    """
    from roadlake.sinks.object_store import mirror_raw_zone as mirror

    target = dest or new_run_dir(spark, "object-store")
    manifest = mirror(read_table(spark, tables_dir, "raw_files"), target, endpoint)
    return manifest.persist(StorageLevel.MEMORY_AND_DISK) if dest is None else manifest


def format_fuel_from_files_job(spark: SparkSession, raw_root: str, out_path: str,
                               strict: bool = True) -> tuple[str, int]:
    """Raw zone on storage to the formatted fuel table.

    Picks the newest ``gouv_fuel/<date>`` folder that holds the feed file,
    reads its XML with Spark's reader (declared schema, ISO-8859-1), and
    averages the prices per department as ``format_fuel_job`` does. Returns
    (snapshot, departments written).
    """
    from roadlake.sources import files

    manifest = files.file_manifest(spark, raw_root)
    snap = files.latest_fuel_snapshot_folder(manifest)
    feed = files.snapshot_feed_files(manifest, snap)
    stations = files.read_station_xml(spark, feed, mode="FAILFAST" if strict else "PERMISSIVE")
    entries = stations.select("cp", F.explode("prix").alias("p")).select("cp", F.col("p.valeur").alias("valeur"))
    fuel, obs = _count(fuel_ops.department_means(fuel_ops.mean_price_inputs(entries, strict)),
                       "fuel_departments")
    write_parquet(fuel, out_path)
    return snap, int(obs.get["rows"])
